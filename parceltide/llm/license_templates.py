"""Text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for ``label``. A match must contain at least a ``min_score`` fraction of its words, in order."""

    label: str
    text: str
    min_score: float = 1.0


# Generic phrases that indicate a document has license terms.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Names of common public licenses, which must match word for word.
LICENSE_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "MIT License"),
    Template("mpl", "Mozilla Public License"),
)

# Opening text of standard license notices. These are often edited, so partial matches are allowed.
LICENSE_NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        0.6,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.6,
    ),
    Template(
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.6,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.6,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        0.6,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.7,
    ),
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *LICENSE_NOTICES)
