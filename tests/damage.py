"""Inject synthetic corruption into test tables: nulls, blanks, inconsistent case and wrong types.

Only keys and columns guaranteed by the schemas are left intact.
"""

import json
import random
from collections import Counter
from decimal import Decimal

PROTECTED_COLUMNS = {
    "exposures": {"date_value"},
    "product_groups": set(),
    "flood_lookups": {"date_value", "lookup"},
    "edm_accounts": {"accgrpid", "db_name", "portacctid"},
    "edm_locations": {"db_name", "locid"},
    "platform_objects": {"object_id", "kind", "name"},
    "sheet_rows": {"configuration_id", "sheet", "row_num"},
    "analyses": {"analysis_id", "app_analysis_id", "analysis_name", "is_group"},
    "losses": {"row_id", "analysis_id", "perspective", "loss_table"},
    "cycle_steps": {
        "step_id",
        "cycle_id",
        "cycle_name",
        "stage_num",
        "step_num",
        "run_num",
    },
    "jobs": {"job_id", "batch_id", "job_configuration_id"},
    "job_tracking": {"tracking_id", "job_id", "job_status", "workflow_id"},
    "override_requests": {"request_id"},
    "platform_references": {"reference_id", "kind", "name"},
}
NON_NULL_COLUMNS = {
    "portfolios",
    "portname",
    "policies",
    "coverages",
    "runs",
    "cells",
    "config_data",
}
JSON_COLUMNS = {
    "cells",
    "config_data",
    "tracking_data",
    "details",
    "additional_properties",
}
KEYLESS_TABLES = ("exposures", "product_groups", "flood_lookups")
CORRUPTION_RATE = 0.03

# Key columns to skew. Each tuple is set to a single value in a separate third of the table's rows.
HOT_KEYS = {
    "exposures": [("location_id",), ("association_name", "product_type")],
    "edm_locations": [("accgrpid",), ("locnum",)],
    "losses": [("analysis_id",), ("event_id",)],
    "jobs": [("batch_id", "job_configuration_id"), ("parent_job_id",)],
    "job_tracking": [("job_id",), ("tracked_ts",)],
}


def concentrate(table: str, rows: list[dict]) -> list[dict]:
    """Return the rows skewed on the table's ``HOT_KEYS``.

    Each key is set to its most frequent non-null value in every third row.
    """
    rows = list(rows)
    for start, columns in enumerate(HOT_KEYS.get(table, [])):
        key_counts = Counter(tuple(row[name] for name in columns) for row in rows)
        hot_key = next(key for key, _ in key_counts.most_common() if None not in key)
        rows[start::3] = [row | dict(zip(columns, hot_key)) for row in rows[start::3]]
    return rows


def damage(table: str, rows: list[dict], seed: int = 1) -> list[dict]:
    rng = random.Random(f"{table} {seed}")

    def should_corrupt(rate: float = CORRUPTION_RATE) -> bool:
        return rng.random() < rate

    def corrupt_json(name: str, document):
        if isinstance(document, list):
            return [corrupt_json(name, entry) for entry in document]
        invalid_values = [None, "", 0, 1.5, True, " 7 "] if name == "cells" else [None]
        return {
            key: (
                rng.choice(invalid_values)
                if should_corrupt(CORRUPTION_RATE / 3)
                else value
            )
            for key, value in document.items()
            if not should_corrupt(CORRUPTION_RATE / 10)
        }

    def corrupt_value(name: str, value):
        if name in PROTECTED_COLUMNS[table] or value is None:
            return value
        is_required = name in NON_NULL_COLUMNS or (table, name) == (
            "edm_locations",
            "details",
        )
        if not is_required and should_corrupt():
            return None
        if isinstance(value, dict):
            return {key: corrupt_value(key, item) for key, item in value.items()}
        if isinstance(value, list):
            items = [corrupt_value(name, item) for item in value]
            with_duplicate = items if name == "portfolios" else items + items[:1]
            return (
                rng.choice([[], items[1:], with_duplicate])
                if should_corrupt()
                else items
            )
        if isinstance(value, str) and name in JSON_COLUMNS:
            return json.dumps(corrupt_json(name, json.loads(value)))
        if isinstance(value, str) and not name.endswith("status") and should_corrupt():
            return rng.choice(
                ["", " ", value.lower(), value.upper(), value + "  ", " " + value]
            )
        if isinstance(value, (Decimal, float)) and should_corrupt():
            return rng.choice([value * 0, -value])
        return value

    def corrupt_row(row: dict) -> dict:
        # Leave every other workbook intact so that some remain valid.
        if table == "sheet_rows" and row["configuration_id"] % 2 == seed % 2:
            return row
        return {name: corrupt_value(name, value) for name, value in row.items()}

    if table in KEYLESS_TABLES:
        rows = rows + [row for row in rows if should_corrupt()] + rows[:1] * 20
    return [corrupt_row(row) for row in rows]
