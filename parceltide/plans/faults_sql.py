"""DuckDB SQL reference queries for :mod:`parceltide.plans.faults`."""

from parceltide.domain import FAULT_TYPES, TOPICS
from parceltide.plans.common_sql import (
    ALL_EVENTS,
    fault_sample_value,
    fault_condition,
    union_by_name,
)
from parceltide.schemas import TABLE_SCHEMAS

_OUTPUT_COLUMNS_TEMPLATE = (
    "topic, record_id, event_id, {}, is_injected_fault, fault_type"
)


def _apply_fault(relation: str, fault: str, condition: str, **overrides: str) -> str:
    overrides |= {"is_injected_fault": "true", "fault_type": f"'{fault}'"}
    replacements = (
        f"CASE WHEN {condition} THEN {value} ELSE {name} END AS {name}"
        for name, value in overrides.items()
    )
    return f"(SELECT * REPLACE ({', '.join(replacements)}) FROM {relation})"


def _inject_null_fields(relation: str, rate: float) -> str:
    condition = f"topic IN ('order_placed', 'shipment_created') AND {fault_condition('null_field', rate)}"
    return _apply_fault(
        relation,
        "null_field",
        condition,
        freight_value_brl="NULL",
        days_to_pickup="NULL",
    )


def inject_late_arrivals(
    relation: str, rate: float | str, max_delay_seconds: int | str
) -> str:
    """Simulate late arrivals by backdating ``event_time`` on a sample of rows."""
    backdated_time = f"event_time - to_seconds(1 + {fault_sample_value('late_delay')} % nullif({max_delay_seconds}, 0))"
    condition = f"event_time IS NOT NULL AND {max_delay_seconds} >= 1 AND {fault_condition('late_arrival', rate)}"
    return _apply_fault(relation, "late_arrival", condition, event_time=backdated_time)


def _inject_duplicates(relation: str, **rates: float | str) -> str:
    duplicates = (
        f"FROM {_apply_fault(relation, fault, 'true')} WHERE {fault_condition(fault, rate)}"
        for fault, rate in rates.items()
    )
    return union_by_name([f"FROM {relation}", *duplicates])


NULLED_FIELDS = f"SELECT {_OUTPUT_COLUMNS_TEMPLATE.format('freight_value_brl, days_to_pickup')} FROM {_inject_null_fields(ALL_EVENTS, 0.10)}"

LATE_ARRIVALS = f"""
    SELECT {_OUTPUT_COLUMNS_TEMPLATE.format("event_time, scanned_at, sla_deadline_at")} FROM {inject_late_arrivals(ALL_EVENTS, 0.10, 300)}"""

DUPLICATES_AND_REQUEUES = f"""
    SELECT {_OUTPUT_COLUMNS_TEMPLATE.format("produced_at, event_time")} FROM {_inject_duplicates(ALL_EVENTS, duplicate=0.05, requeue=0.005)}"""

ALL_FAULTS = f"""
    SELECT {_OUTPUT_COLUMNS_TEMPLATE.format("event_time, freight_value_brl, days_to_pickup")}
    FROM {_inject_duplicates(inject_late_arrivals(_inject_null_fields(ALL_EVENTS, 0.02), 0.03, 300), duplicate=0.01, requeue=0.005)}"""


def inject_zone_blackouts(time_col: str, tiebreakers: str) -> str:
    """Apply zone blackouts to the scans and add a ``masked`` flag, recursing over each blackout's last scan."""
    condition = (
        f"coalesce(starts_with(delivery_zone, '450') AND {time_col} IS NOT NULL, false)"
    )
    return f"""(
        WITH RECURSIVE matching AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY {time_col}, {tiebreakers}) AS turn FROM delivery_update WHERE {condition}),
        passed(turn) AS (
            SELECT 0::BIGINT
            UNION ALL
            SELECT (SELECT min(later.turn) FROM matching later WHERE later.{time_col} >= opener.{time_col} + INTERVAL 2 HOUR)
            FROM passed JOIN matching opener ON opener.turn = passed.turn + 1)
        SELECT * REPLACE (CASE WHEN masked THEN '000' ELSE delivery_zone END AS delivery_zone) FROM (
            SELECT * EXCLUDE (turn), NOT EXISTS (FROM passed WHERE passed.turn = matching.turn) AS masked FROM matching
            UNION ALL SELECT *, false FROM delivery_update WHERE NOT {condition}))"""


ZONE_BLACKOUT = f"""
    SELECT record_id, event_id, event_time, delivery_zone, masked, fault_type
    FROM {inject_zone_blackouts("event_time", "event_id NULLS LAST, record_id")}"""


def _setting_expr(name: str, default: float) -> str:
    is_number = f"json_type(file, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    configured_value = f"json_extract(file, '$.{name}')::DOUBLE"
    return f"CASE WHEN file IS NULL THEN 0 WHEN {is_number} THEN {configured_value} ELSE {default} END"


def _inject_scheduled_faults(topic: str) -> str:
    columns = TABLE_SCHEMAS[topic].names
    candidate_columns = f"[name FOR name IN targets IF list_contains({columns}, name)]"
    target_column = f"{candidate_columns}[1 + {fault_sample_value('null_target')} % nullif(len({candidate_columns}), 0)]"
    with_target = f"""(SELECT *, CASE WHEN {fault_condition("null_field", "null_field_rate")} THEN {target_column} END AS target
                 FROM darkened WHERE topic = '{topic}')"""
    with_nulls = _apply_fault(
        with_target,
        "null_field",
        "target IS NOT NULL",
        **{name: f"IF(target = '{name}', NULL, {name})" for name in columns},
    )
    with_late_arrivals = inject_late_arrivals(
        with_nulls, "late_arrival_rate", "max_delay"
    )
    with_duplicates = _inject_duplicates(
        with_late_arrivals, duplicate="duplicate_rate", requeue="requeue_rate"
    )
    return f"SELECT topic, setting_id, appended_at, {', '.join(columns)} FROM {with_duplicates}"


# All events with the faults configured in ``drill_settings``. Blackouts recurse from each timer start to the next.
SCHEDULED_FAULT_EVENTS = f"""(
    WITH RECURSIVE files AS (
        SELECT setting_id, loaded_at, CASE WHEN json_valid(settings_json) THEN
                   IF(json_extract(settings_json, '$.active')::VARCHAR = 'true', settings_json, NULL) END AS file
        FROM drill_settings QUALIFY row_number() OVER (PARTITION BY loaded_at ORDER BY setting_id DESC) = 1),
    versions AS (
        SELECT setting_id, loaded_at, {_setting_expr("null_field_rate", 0.02)} AS null_field_rate,
               {_setting_expr("late_arrival_rate", 0.03)} AS late_arrival_rate,
               {_setting_expr("duplicate_rate", 0.01)} AS duplicate_rate, {_setting_expr("requeue_rate", 0.005)} AS requeue_rate,
               floor({_setting_expr("late_arrival_max_delay_seconds", 300)})::BIGINT AS max_delay,
               floor({_setting_expr("zone_blackout_duration_event_seconds", 7200)})::BIGINT AS dark_seconds,
               CASE WHEN json_type(file, '$.zone_blackout_prefix') = 'VARCHAR' AND dark_seconds > 0
                    THEN json_extract_string(file, '$.zone_blackout_prefix') END AS prefix,
               CASE WHEN json_type(file, '$.null_field_targets') = 'ARRAY'
                    THEN json_extract_string(file, '$.null_field_targets[*]')
                    ELSE ['freight_value_brl', 'days_to_pickup'] END AS targets
        FROM files),
    versioned AS MATERIALIZED (
        SELECT *, produced_at AS appended_at, row_number() OVER (ORDER BY produced_at, record_id) AS turn,
               coalesce(starts_with(delivery_zone, prefix), false) AS matches
        FROM {ALL_EVENTS} events ASOF LEFT JOIN versions ON events.produced_at >= versions.loaded_at),
    stops(turn) AS (
        SELECT 0::BIGINT
        UNION ALL
        SELECT (SELECT min(later.turn) FROM versioned later
                WHERE later.turn > opener.turn AND later.topic = 'delivery_update' AND (later.prefix IS NULL
                      OR later.matches AND later.produced_at >= opener.produced_at + to_seconds(later.dark_seconds)))
        FROM (SELECT (SELECT min(turn) FROM versioned WHERE matches AND turn > stops.turn) AS turn FROM stops)
        JOIN versioned opener USING (turn)),
    darkened AS MATERIALIZED (
        SELECT * REPLACE (CASE WHEN matches AND NOT EXISTS (FROM stops WHERE stops.turn = versioned.turn)
                               THEN '000' ELSE delivery_zone END AS delivery_zone)
        FROM versioned)
    FROM {union_by_name(map(_inject_scheduled_faults, TOPICS))})"""

SCHEDULED_FAULTS = f"""
    SELECT {_OUTPUT_COLUMNS_TEMPLATE.format("setting_id, event_time, freight_value_brl, days_to_pickup, delivery_zone")}
    FROM {SCHEDULED_FAULT_EVENTS}"""

_BASE_AND_RATE = """
    row_count - CASE WHEN fault_type IN ('duplicate', 'requeue') THEN fault_count ELSE 0 END AS base_count,
    fault_count / greatest(base_count, 1) AS observed_rate"""

FAULT_RATES = f"SELECT topic, fault_type, fault_count, {_BASE_AND_RATE} FROM " + union_by_name(
    f"""SELECT '{topic}' AS topic, '{fault}' AS fault_type, count(*) AS row_count,
               count(*) FILTER (events.fault_type = '{fault}') AS fault_count FROM {topic} events"""
    for topic in TOPICS
    for fault in FAULT_TYPES
)

FAULT_RATES_BY_SETTING = f"""
    WITH versions AS (
        SELECT setting_id, loaded_at, CASE WHEN json_valid(settings_json) THEN settings_json END AS settings
        FROM fault_settings QUALIFY row_number() OVER (PARTITION BY loaded_at ORDER BY setting_id DESC) = 1),
    tags AS (
        SELECT setting_id, settings, topic, events.fault_type AS tag,
               unnest({list(FAULT_TYPES)}) AS fault, unnest([0.03, 0.01, 0.02, 0.005])::DOUBLE AS default_rate
        FROM {ALL_EVENTS} events ASOF JOIN versions ON events.produced_at >= versions.loaded_at),
    counts AS (
        SELECT setting_id, topic, fault AS fault_type,
               CASE WHEN json_extract(settings, '$.active')::VARCHAR IS DISTINCT FROM 'true' THEN 0
                    WHEN json_type(settings, '$.' || fault || '_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN json_extract(settings, '$.' || fault || '_rate')::DOUBLE
                    ELSE default_rate END AS configured_rate,
               count(*) AS row_count, count(*) FILTER (tag = fault) AS fault_count
        FROM tags GROUP BY ALL)
    SELECT setting_id, topic, fault_type, configured_rate, fault_count, {_BASE_AND_RATE},
           observed_rate BETWEEN 0.5 * configured_rate - 1e-12 AND 1.5 * configured_rate + 1e-12 AS as_configured
    FROM counts"""
