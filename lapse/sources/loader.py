"""Validated, restartable load of the nine exports into typed tables.

Every row is classified before anything is written. A row is rejected by the first
rule it breaks, in this order:

0. CSV records only: a value that does not fit its type (``unparsable``);
1. keyed tables: a null key part (``null_key``); extra copies of an identical row
   (``duplicate_row``, one copy stays); every row of a key held by differing rows
   (``conflicting_key``);
2. customers without a person (``null_person``);
3. a state longer than two characters once trailing spaces are dropped
   (``state_too_long``); a product measure that is not a whole int (``not_integer``);
4. a non-null reference that matches no *loaded* parent row (``missing_<parent>``);
   parents are settled first, so rejections cascade to children.

Reviews and geolocation keep repeated rows. Loaded values equal the input, except that
measures become ints, accepted states lose trailing spaces, and reviews get
``review_pk`` (1..n).

Identical rows are grouped with their number of copies, so a row repeated millions of
times is one record; rejected rows go to ``_quarantine/<table>`` with their rule and
copy count. Classified tables are staged under the output folder, so children check
references against staged parents instead of recomputing them, and only then are the
typed tables written (overwrite mode).

Restarts: after a table is written, a marker records the input fingerprint and counts.
A rerun over unchanged input skips tables whose marker matches and rewrites the
others whole, so no table is missing, partial or mixed from two runs. Staged tables have markers
too: what a stopped load has checked is not checked again. Its staged tables stay under
``_staging``, as a load deletes only what it staged itself.

Records of CSV exports are loaded in the same way. The text of a rejected one (``_record``) goes
to the quarantine with the rule that it breaks.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.operators.checks import has_fraction, state_too_long
from lapse.sources import files
from lapse.sources.ingest import (
    EXPORT_SUFFIXES, INT_MAX, INT_MIN, RECORD, UNPARSABLE, export_records, find_exports,
    record_text,
)
from lapse.sources.keys import with_surrogate_key
from lapse.sources.schemas import (
    FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS, PRODUCT_MEASURES, STATE_COLUMNS, TYPED,
)
from lapse.sources.tables import Tables

COPIES, RULE = "_copies", "_rule"


def _first(rule: Column, broken: Column, name: str) -> Column:
    """Keep an earlier rule; otherwise ``name`` where ``broken`` holds."""
    return F.when(rule.isNull() & F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(rule)


def _key_rules(df: DataFrame, keys: Sequence[str], record: Sequence[str]) -> DataFrame:
    cols = [c for c in df.columns if c not in record]
    # Rows are dealt out once, by the first key part: copies, variants of a key and (for lines
    # of an order) the order they refer to then meet without moving whole rows again.
    rows = df.repartition(keys[0]).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))
    # Equal rows can be written in several ways (40 and 40.0); the first one stands for all.
    first = F.row_number().over(Window.partitionBy(*cols).orderBy(*record)) == 1 if record \
        else F.lit(True)
    rows = rows.withColumn("_first", first).withColumn(
        "_variants", F.count(F.when(F.col("_first"), 1)).over(Window.partitionBy(*keys)))
    incomplete = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    rows = rows.withColumn(RULE, F.when(incomplete, F.lit("null_key"))
                           .when(F.col("_variants") > 1, F.lit("conflicting_key"))
                           .when(~F.col("_first"), F.lit("duplicate_row")))

    def part(copies: Column, rule: Column) -> Column:
        return F.struct(copies.cast("long").alias(COPIES), rule.cast("string").alias(RULE))

    one, rest = part(F.lit(1), F.lit(None)), part(F.col(COPIES) - 1, F.lit("duplicate_row"))
    return rows.select(*df.columns, F.inline(
        F.when(F.col(RULE).isNotNull(), F.array(part(F.col(COPIES), F.col(RULE))))
        .when(F.col(COPIES) > 1, F.array(one, rest)).otherwise(F.array(one))))


def classify(name: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``name`` with ``_copies`` and the first broken rule (null if accepted).

    ``parents`` maps a parent table name to its accepted rows.
    """
    record = [RECORD] if RECORD in df.columns else []
    unparsable = None
    if UNPARSABLE in df.columns:
        unparsable = df.where(UNPARSABLE).drop(UNPARSABLE).withColumns(
            {COPIES: F.lit(1).cast("long"), RULE: F.lit("unparsable")})
        df = df.where(~F.col(UNPARSABLE)).drop(UNPARSABLE)
    cols = df.columns
    if name in PRIMARY_KEYS:
        out = _key_rules(df, PRIMARY_KEYS[name], record)
    else:
        out = df.select(*cols, F.lit(1).cast("long").alias(COPIES),
                        F.lit(None).cast("string").alias(RULE))
    rule = F.col(RULE)
    if name == "customers":
        rule = _first(rule, F.col("customer_unique_id").isNull(), "null_person")
    for table, column in STATE_COLUMNS:
        if table == name:
            rule = _first(rule, state_too_long(F.col(column)), "state_too_long")
    if name == "products":
        for m in PRODUCT_MEASURES:
            c = F.col(m)
            rule = _first(rule, has_fraction(c) | (c < INT_MIN) | (c > INT_MAX), "not_integer")
    out = out.withColumn(RULE, rule)
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child != name:
            continue
        found = f"_found_{column}"
        keys = (parents[parent].select(F.col(parent_column).alias(column)).distinct()
                .withColumn(found, F.lit(True)))
        out = (out.join(keys, column, "left")
               .withColumn(RULE, _first(F.col(RULE), F.col(column).isNotNull()
                                        & F.col(found).isNull(), f"missing_{parent}"))
               .drop(found))
    out = out.select(*cols, COPIES, RULE)
    return out if unparsable is None else out.unionByName(unparsable)


def typed(name: str, accepted: DataFrame) -> DataFrame:
    """Accepted rows in the typed schema (int measures, trimmed states, review keys)."""
    cols = []
    states = {c for t, c in STATE_COLUMNS if t == name}
    for field in TYPED[name].fields:
        if field.name == "review_pk":
            continue
        c = F.col(field.name)
        if field.name in states:
            c = F.rtrim(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    out = accepted.select(*cols)
    if name == "order_reviews":
        out = with_surrogate_key(out, "review_pk")
    return out


def _write(rows: DataFrame, path: str) -> None:
    """Store ``rows`` in place of what ``path`` holds; ids take half the space under zstd."""
    rows.write.mode("overwrite").option("compression", "zstd").parquet(path)


def _marker(out: str, name: str) -> str:
    return f"{out}/_commits/{name}.json"


def _committed(spark: SparkSession, out: str, name: str, fp: str | None) -> dict | None:
    text = files.read_text(spark, _marker(out, name))
    if not text or fp is None:
        return None
    marker = json.loads(text)
    return marker if marker.get("fingerprint") == fp else None


def load_dataset(t: Tables, out: str, tables: Sequence[str] | None = None,
                 inputs: Sequence[str] | None = None) -> DataFrame:
    """Classify all tables, then write the typed tables (all, or ``tables``) under ``out``.

    Returns ``table_name, rows_read, rows_loaded, rows_rejected`` per written table,
    taken from the load's own records. ``inputs`` are the files that a restarted load must
    find unchanged, by default the tables' own.
    """
    spark = t.spark
    targets = [n for n in LOAD_ORDER if tables is None or n in tables]
    if inputs is None and t.folder:
        inputs = [f"{t.folder}/{n}.parquet" for n in LOAD_ORDER]
    fp = files.fingerprint(spark, list(inputs)) if inputs else None
    staging = f"{out}/_staging/{fp or uuid.uuid4().hex}"
    own = not files.exists(spark, staging)
    done = {n: _committed(spark, out, n, fp) for n in LOAD_ORDER}
    accepted: dict[str, DataFrame] = {}
    staged: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        if done[name]:
            accepted[name] = spark.read.parquet(f"{out}/{name}")
            continue
        if not _committed(spark, staging, name, fp):
            _write(classify(name, t.table(name), accepted), f"{staging}/{name}")
            files.write_text(spark, _marker(staging, name), json.dumps({"fingerprint": fp}))
        staged[name] = spark.read.parquet(f"{staging}/{name}")
        accepted[name] = staged[name].where(F.col(RULE).isNull())
    markers = {}
    for name in targets:
        if done[name]:
            markers[name] = done[name]
            continue
        counts = staged[name].agg(
            F.coalesce(F.sum(COPIES), F.lit(0)).alias("read"),
            F.coalesce(F.sum(F.when(F.col(RULE).isNull(), F.col(COPIES))), F.lit(0))
            .alias("loaded")).first()
        files.write_text(spark, _marker(out, name), json.dumps({"state": "writing"}))
        _write(typed(name, accepted[name]), f"{out}/{name}")
        _write(staged[name].where(F.col(RULE).isNotNull()).select(
            F.lit(name).alias("table_name"), F.col(RULE).alias("rule"),
            F.col(COPIES).alias("copies"),
            *[record_text(name).alias(c) if c == RECORD else F.col(c)
              for c in staged[name].columns if c not in (COPIES, RULE)]),
            f"{out}/_quarantine/{name}")
        markers[name] = {"fingerprint": fp, "rows_read": int(counts["read"]),
                         "rows_loaded": int(counts["loaded"])}
        files.write_text(spark, _marker(out, name), json.dumps(markers[name]))
    unfinished = fp and any(not done[n] and n not in markers for n in LOAD_ORDER)
    if own and not unfinished:
        files.delete_own(spark, staging)
    rows = [(n, m["rows_read"], m["rows_loaded"], m["rows_read"] - m["rows_loaded"])
            for n, m in markers.items()]
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


#: What became of a record, by the rule it broke first; all others lack a loaded parent.
OUTCOMES = {
    "unparsable": "unparsable", "null_key": "key", "duplicate_row": "key",
    "conflicting_key": "key", "null_person": "person", "state_too_long": "domain",
    "not_integer": "domain",
}


def load_csv_exports(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load all CSV exports in ``folder`` and count every record by what became of it.

    Returns ``table_name, outcome, rows``: ``loaded``, or the check that the record failed
    first (``unparsable``, ``key``, ``person``, ``domain``, ``reference``). Rejected records are
    under ``_quarantine`` with their text, rule and number of copies. A stopped load can be run
    again and goes on from the tables it has finished.
    """
    paths = [path for suffix in EXPORT_SUFFIXES.values()
             for path in find_exports(spark, folder, suffix)]
    records = Tables.of(spark, **export_records(spark, folder))
    loaded = load_dataset(records, out, inputs=paths).select(
        "table_name", F.lit("loaded").alias("outcome"), F.col("rows_loaded").alias("rows"))
    rule = F.create_map(*[F.lit(x) for pair in OUTCOMES.items() for x in pair])[F.col("rule")]
    rejected = [spark.read.parquet(f"{out}/_quarantine/{name}").select(
        "table_name", F.coalesce(rule, F.lit("reference")).alias("outcome"),
        F.col("copies").alias("rows")) for name in LOAD_ORDER]
    return reduce(DataFrame.unionByName, [loaded.where("rows > 0"), *rejected]).groupBy(
        "table_name", "outcome").agg(F.sum("rows").alias("rows"))


def stored_row_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows of each committed typed table under ``out``, read back from storage."""
    frames = [spark.read.parquet(f"{out}/{n}").agg(F.count(F.lit(1)).alias("rows_loaded"))
              .select(F.lit(n).alias("table_name"), "rows_loaded") for n in LOAD_ORDER]
    return reduce(DataFrame.unionByName, frames)


def _accepted_sql(name: str) -> str:
    """DuckDB SQL for the rows of ``name`` the load accepts (reference for tests)."""
    conds = []
    if name in PRIMARY_KEYS:
        keys = PRIMARY_KEYS[name]
        key_list = ", ".join(keys)
        source = f"(SELECT DISTINCT * FROM {name})"
        conds += [f"{k} IS NOT NULL" for k in keys]
        conds.append(f"({key_list}) IN (SELECT ({key_list}) FROM {source} "
                     f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)} "
                     f"GROUP BY ALL HAVING count(*) = 1)")
    else:
        source = name
    if name == "customers":
        conds.append("customer_unique_id IS NOT NULL")
    for table, column in STATE_COLUMNS:
        if table == name:
            conds.append(f"({column} IS NULL OR length(rtrim({column}, ' ')) <= 2)")
    if name == "products":
        conds += [f"({m} IS NULL OR ({m} = floor({m}) AND {m} BETWEEN {INT_MIN} AND {INT_MAX}))"
                  for m in PRODUCT_MEASURES]
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child == name:
            conds.append(f"({column} IS NULL OR {column} IN "
                         f"(SELECT {parent_column} FROM acc_{parent}))")
    where = " AND ".join(conds) if conds else "TRUE"
    return f"acc_{name} AS (SELECT * FROM {source} WHERE {where})"


# Reference SQL (DuckDB dialect) for the load's per-table counts.
LOAD_DATASET_SQL = ("WITH " + ",\n".join(_accepted_sql(n) for n in LOAD_ORDER) + "\n"
                    + " UNION ALL ".join(
                        f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows_read, "
                        f"(SELECT count(*) FROM acc_{n}) AS rows_loaded, "
                        f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM acc_{n}) "
                        f"AS rows_rejected" for n in LOAD_ORDER))
LOAD_RESTART_SQL = (f"SELECT table_name, rows_loaded FROM ({LOAD_DATASET_SQL})")
