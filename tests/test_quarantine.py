"""Loading the rows that pass: nothing is lost, and what is loaded meets every constraint."""

from __future__ import annotations

from collections import Counter

from orderstar.operators import quality
from orderstar.plans.quarantine import load_passing, stored_star
from orderstar.schemas import FACTS, FOREIGN_KEYS, STAR_KEYS, STAR_TABLES, required_columns
from orderstar.sources.warehouse import FileWarehouse


def test_loaded_and_set_aside_rows_are_the_star(spark, odd, scratch_dir):
    star = stored_star(spark, odd)
    warehouse, quarantine = FileWarehouse(spark, f"{scratch_dir}/warehouse"), f"{scratch_dir}/quarantine"
    reasons = {tuple(r) for r in load_passing(star, warehouse, quarantine).collect()}
    loaded = {t: [r.asDict() for r in warehouse.read(t).collect()] for t in STAR_TABLES}

    want = set()
    for t in STAR_TABLES:
        aside = spark.read.parquet(f"{quarantine}/{t}").drop("problems").collect()
        rows = star[t].collect()
        assert Counter(tuple(r.values()) for r in loaded[t]) + Counter(aside) == Counter(rows)
        key = next((fk.fact_id for fk in FOREIGN_KEYS if fk.fact == t), STAR_KEYS[t])
        text = {r[key]: None if r[key] is None else str(r[key]) for r in rows}
        want |= {(t, text[r[key]], c, "missing_value") for r in rows for c in required_columns(t)
                 if c in star[t].columns and r[c] is None}
        if t not in FACTS:
            counts = Counter(r[key] for r in rows)
            want |= {(t, text[k], key, "repeated_key") for k, n in counts.items() if n > 1}
    for fk in FOREIGN_KEYS:
        known = {r[fk.dimension_key] for r in loaded[fk.dimension]}
        want |= {(fk.fact, str(r[fk.fact_id]), fk.column, "unknown_key") for r in star[fk.fact].collect()
                 if r[fk.column] is not None and r[fk.column] not in known}
    assert reasons == want and reasons

    tables = {t: warehouse.read(t) for t in STAR_TABLES}
    assert quality.foreign_key_orphans(tables).count() == 0
    assert quality.primary_key_problems({t: tables[t] for t in STAR_TABLES if t not in FACTS}).count() == 0


def test_one_unknown_value_in_most_rows(spark, odd):
    star = stored_star(spark, odd)
    star["fact_payment"] = star["fact_payment"].selectExpr("* except (currency_id)", "-5L as currency_id")
    found = quality.foreign_key_orphans(star).where("fact_table = 'fact_payment' and fk_column = 'currency_id'")
    assert found.where("value = '-5'").count() == found.count() == star["fact_payment"].count()
