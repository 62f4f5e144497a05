"""How late facts arrive, and what they change in an extract that was already delivered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.catalogue import codes
from wardline.catalogue.groups import SITE
from wardline.functions.text import identifier, literal
from wardline.functions.times import MICROS_PER_DAY, micros_between
from wardline.operators.grouping import aggregate
from wardline.operators.ordered import exact_quantiles


def load_delays(facts: DataFrame, visits: DataFrame) -> DataFrame:
    """Per site and record, the days from arrival until a visit's last fact was imported.

    An extract of a period is all but final once its end lies ``p99_days`` in the past.
    """
    completed = aggregate(
        facts.selectExpr(
            "encounter_num", f"{codes.RECORD_NAME} AS record", "import_date"
        ),
        ["encounter_num", "record"],
        last_import="max(import_date)",
    )
    delays = completed.join(visits, "encounter_num").selectExpr(
        f"{SITE} AS site",
        "record",
        f"{micros_between('start_date', 'last_import')} AS delay",
    )
    fractions = {"median_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    return exact_quantiles(delays, ["site", "record"], "delay", **fractions).selectExpr(
        "site",
        "record",
        "n AS visits",
        *(f"{name} / {MICROS_PER_DAY} AS {name}" for name in fractions),
    )


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that are ``added``, ``removed`` or ``changed`` between two versions of a table.

    ``changed_columns`` names the columns that differ, in table order and separated by commas.
    """
    columns = [column for column in new.columns if column not in keys]
    values = f"struct({', '.join(map(identifier, columns))})"
    versions = old.selectExpr(*keys, f"{values} AS old").join(
        new.selectExpr(*keys, f"{values} AS new"), list(keys), "full"
    )
    differing = ", ".join(
        f"if(old.{identifier(name)} <=> new.{identifier(name)}, NULL, {literal(name)})"
        for name in columns
    )
    return versions.filter("old IS DISTINCT FROM new").selectExpr(
        *keys,
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                ELSE 'changed' END AS change""",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {differing})) AS changed_columns",
    )
