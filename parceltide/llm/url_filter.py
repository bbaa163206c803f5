"""URL allow and block rules, applied with a sort-merge range join using only DataFrame operations.

With its labels reversed, a host is prefixed by the key of every parent domain, just as a path is
prefixed by every parent directory. Each prefix is an interval of sorted keys, and these intervals nest.
One sweep over the sorted keys finds the rule hosts for each URL, and a second finds their matching paths.
Neither the URLs nor the rules need to be small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parceltide.llm.frames import ascii_lower
from parceltide.operators.joins import lookup
from parceltide.session import durable

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def match_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row to every prefix of its ``key`` in ``prefixes``, adding that prefix's ``value``.

    ``prefixes`` must be unique on ``key``. Keys are binary and must not contain 0xFF, the sentinel that
    closes a prefix's interval. The sweep-line stack is represented by level: its depth is the running sum
    of open and close events, and each level holds the last prefix opened at that depth. Each range
    partition is swept independently, with its initial stack derived from a summary of earlier partitions.
    """
    payload_cols = [name for name in df.columns if name != "key"]
    endpoints = prefixes.selectExpr(
        "stack(2, key, 1, concat(key, X'FF'), -1) AS (key, step)", "value"
    )
    events = endpoints.unionByName(
        df.withColumn("step", F.lit(0)), allowMissingColumns=True
    )
    sort_cols = [F.col("key"), F.col("step").desc()]
    # Including the payload columns lets a skewed key, such as a very large host, span several partitions.
    events = durable(
        events.repartitionByRange(*sort_cols, *payload_cols).withColumn(
            "block", F.spark_partition_id()
        )
    )

    def prior_blocks_window(*keys: str) -> Window:
        return (
            Window.partitionBy(*keys)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def running_window(*keys: str) -> Window:
        return (
            Window.partitionBy("block", *keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    block_depths = events.groupBy("block").agg(F.sum("step").alias("net"))
    block_depths = block_depths.select(
        "block",
        F.coalesce(F.sum("net").over(prior_blocks_window()), F.lit(0)).alias(
            "inherited"
        ),
    )
    levels = (
        events.join(F.broadcast(block_depths), "block")
        .withColumn("height", F.col("inherited") + F.sum("step").over(running_window()))
        .filter("step >= 0 AND height > 0")
        .withColumn(
            "level", F.expr("explode(sequence(if(step = 1, height, 1), height))")
        )
        .withColumn("opened", F.expr("if(step = 1, struct(key, value), NULL)"))
    )
    block_stacks = levels.groupBy("block", "level").agg(F.max("opened").alias("last"))
    block_stacks = block_stacks.select(
        "block",
        "level",
        F.max("last").over(prior_blocks_window("level")).alias("carried"),
    )
    return (
        levels.join(block_stacks, ["block", "level"])
        .withColumn(
            "entry",
            F.coalesce(
                F.last("opened", ignorenulls=True).over(running_window("level")),
                "carried",
            ),
        )
        .filter("step = 0")
        .select(*payload_cols, "entry.value")
    )


def _host_key(host_col: str) -> Column:
    """Convert ``www.example.com`` to ``com.example.www.``; the trailing dot prevents partial label matches."""
    return F.concat(
        F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _path_key(host_col: str, path_col: str) -> Column:
    return F.concat(_host_key(host_col), F.lit(b"\xfe"), F.col(path_col).cast("binary"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each input row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path
    follows up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. ``rules`` has
    ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains by path prefix.
    Precedence goes to the longest rule, then the longest host, then ``block`` over ``allow``. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    A null rule path matches every path; rules without a host or verdict are ignored. Duplicate rows
    and null IDs are evaluated normally, extra columns are ignored, and empty input produces empty output.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    rules = (
        rules.filter("host <> '' AND verdict IS NOT NULL")
        .groupBy(
            ascii_lower("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", F.concat("host", "path"))
    )
    host_matches = match_prefixes(
        urls.select("host", "path").distinct().withColumn("key", _host_key("host")),
        rules.select(
            _host_key("host").alias("key"), F.col("host").alias("value")
        ).distinct(),
    )
    ranked_rule = F.struct(
        F.length("rule").alias("length"),
        F.length("host").alias("host_length"),
        "rule",
        "verdict",
    )
    path_matches = match_prefixes(
        host_matches.select("host", "path", _path_key("value", "path").alias("key")),
        rules.select(
            _path_key("host", "path").alias("key"), ranked_rule.alias("value")
        ),
    )
    best_matches = path_matches.groupBy("host", "path").agg(
        F.max("value").alias("winner")
    )
    return lookup(urls, best_matches, ["host", "path"]).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )
