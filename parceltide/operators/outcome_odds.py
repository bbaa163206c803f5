"""Parcel status transitions and final status probabilities, modeled as a Markov chain per zone."""

from itertools import product

from pyspark.sql import DataFrame

from parceltide.domain import FINAL_STATUSES, OPEN_STATUSES, SCAN_STATUSES
from parceltide.functions.expressions import (
    all_not_null_sql,
    aliased_columns,
    is_in_sql,
    quoted,
)
from parceltide.functions.times import HOUR, floor_to

# Statuses are encoded by their index in this array, with the open statuses first.
_STATUSES = f"array({', '.join(map(quoted, SCAN_STATUSES))})"
_IS_FINAL = f"source >= {len(OPEN_STATUSES)}"


def status_transitions(scans: DataFrame) -> DataFrame:
    """Count ``source`` to ``target`` transitions per zone as ``moves``, up to each parcel's first final status.

    A parcel is assigned to the maximum zone among its scans. Scans can be heavily skewed toward one
    parcel, so transitions are pre-aggregated by hour before the per-parcel sort.
    """
    hour_partition = "PARTITION BY shipment_id, hour"
    shipment_partition = "PARTITION BY shipment_id"

    def has_prior_final_status_sql(partition: str) -> str:
        window_spec = f"{partition} ORDER BY scanned_at, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"coalesce(bool_or({_IS_FINAL}) OVER ({window_spec}), false)"

    def next_status_sql(partition: str) -> str:
        return f"lead(source) OVER ({partition} ORDER BY scanned_at, source)"

    deduplicated_scans = (
        scans.filter(
            f"{all_not_null_sql('shipment_id', 'scanned_at')} AND {is_in_sql('status', SCAN_STATUSES)}"
        )
        .groupBy(
            "shipment_id",
            "scanned_at",
            *aliased_columns(source=f"int(array_position({_STATUSES}, status)) - 1"),
        )
        .agg(*aliased_columns(delivery_zone="max(delivery_zone)"))
        .withColumn("hour", floor_to("scanned_at", HOUR))
    )
    hourly_transitions = (
        deduplicated_scans.selectExpr(
            "* EXCEPT (delivery_zone)",
            f"max(delivery_zone) OVER ({hour_partition}) AS delivery_zone",
            f"{next_status_sql(hour_partition)} AS target",
            f"{has_prior_final_status_sql(hour_partition)} AS ended",
        )
        .filter("NOT ended")
        .groupBy("shipment_id", "hour", "delivery_zone", "source", "target")
        .agg(*aliased_columns(scanned_at="min(scanned_at)", moves="count(*)"))
    )
    # The last scan of each hour still has a null target. It sorts just before the next hour's first scan.
    return (
        hourly_transitions.selectExpr(
            f"max(delivery_zone) OVER ({shipment_partition}) AS delivery_zone",
            "source",
            f"coalesce(target, {next_status_sql(shipment_partition)}) AS target",
            f"{has_prior_final_status_sql(shipment_partition)} AS ended",
            "moves",
        )
        .filter(f"NOT ended AND NOT {_IS_FINAL} AND target IS NOT NULL")
        .groupBy("delivery_zone", "source", "target")
        .agg(*aliased_columns(moves="sum(moves)"))
    )


def compute_absorption_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute the probability of reaching each final status, per zone and open status with transitions.

    For each starting status (``here``), the other open statuses are eliminated one at a time. Transitions
    into an eliminated status are redistributed in proportion to its outgoing weights, or go to ``stuck`` if
    it has none. This is exact for unlimited steps and uses no subtraction, so zero probabilities stay zero.
    """
    num_open = len(OPEN_STATUSES)
    num_statuses = len(SCAN_STATUSES)
    sources = ["here", *(f"other{offset}" for offset in range(1, num_open))]
    index_exprs = {
        name: f"(source + {offset}) % {num_open}" for offset, name in enumerate(sources)
    }
    index_exprs |= {
        status: str(SCAN_STATUSES.index(status)) for status in FINAL_STATUSES
    }
    targets = [*index_exprs, "stuck"]

    def count_sql(source: str, target: str) -> str:
        if target == "stuck":
            return "0"
        return f"coalesce(try_element_at(moves, ({index_exprs[source]}) * {num_statuses} + {index_exprs[target]}), 0)"

    def probability_sql(source: str, target: str) -> str:
        outgoing_weight = " + ".join(
            f"{source}_to_{name}" for name in targets if name != source
        )
        return f"coalesce(try_divide({source}_to_{target}, {outgoing_weight}), {int(target == 'stuck')})"

    weights = [
        f"double({count_sql(source, target)}) AS {source}_to_{target}"
        for source, target in product(sources, targets)
    ]
    chain = (
        transitions.groupBy("delivery_zone")
        .agg(
            *aliased_columns(
                moves=f"map_from_entries(collect_list(struct(source * {num_statuses} + target, moves)))"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {num_open - 1})) AS source")
        .selectExpr(
            "delivery_zone",
            f"{_STATUSES}[source] AS status",
            f"{' + '.join(count_sql('here', target) for target in index_exprs)} AS transition_count",
            *weights,
        )
        .filter("transition_count > 0")
    )
    passthrough_columns = ("delivery_zone", "status", "transition_count")
    while len(sources) > 1:
        eliminated = sources.pop()
        updated_weights = [
            f"{source}_to_{target} + {source}_to_{eliminated} * {probability_sql(eliminated, target)} AS {source}_to_{target}"
            for source in sources
            for target in targets
            if target != eliminated
        ]
        chain = chain.selectExpr(*passthrough_columns, *updated_weights)
        targets.remove(eliminated)
    return chain.selectExpr(
        *passthrough_columns,
        *(
            f"{probability_sql('here', status)} AS p_{status}"
            for status in FINAL_STATUSES
        ),
    )
