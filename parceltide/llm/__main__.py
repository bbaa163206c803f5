"""Command-line entry point for the corpus jobs: ``python -m parceltide.llm --help``."""

import inspect
import sys

from parceltide import cli
from parceltide.llm import queries

JOBS = {
    name: function
    for name, function in cli.get_public_functions(queries).items()
    if "data_dir" in inspect.signature(function).parameters
}

if __name__ == "__main__":
    sys.exit(cli.main(functions=JOBS))
