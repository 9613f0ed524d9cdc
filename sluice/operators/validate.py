"""Contract validation of landed feed rows as one Spark projection.

``validate_feed`` types every field, resolves aliases, checks required fields,
enumerations, ranges, review flags and the telemetry unit metadata, and
fingerprints the raw payload, all with built-in column expressions.  Errors
quarantine a row; warnings stay on it in ``issues``.  A row is only accepted
when its file was not rejected whole (see ``sluice.sources.files``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import StringType

from sluice.functions.parsing import PARSERS, is_empty, lit, name, strip_text
from sluice.functions.payload import payload_hash, payload_json
from sluice.operators.contracts import LANDING_FILE, LANDING_ROW, FeedContract
from sluice.sources.files import OK, file_inventory
from sluice.sources.tables import Tables, broadcast_if

ERRORS = "__errors"
PAYLOAD = "__payload"
FILE_OK = "__file_ok"


def _sorted_codes(codes: list[str]) -> str:
    """The codes that are not null.  Joining them as text costs little for the many rows that have none."""
    if not codes:
        return "cast(array() as array<string>)"
    return f"sort_array(array_distinct(array_remove(split(concat_ws(',', {', '.join(codes)}), ','), '')))"


def _when(cond: str, code: str) -> str:
    return f"case when {cond} then {lit(code)} end"


def raw_columns(contract: FeedContract, df: DataFrame) -> list[str]:
    """Physical payload columns of the landed table: all but provenance and partition."""
    skip = {LANDING_FILE, LANDING_ROW, contract.partition}
    return [c for c in df.columns if c not in skip]


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate a projection once, as a ``Generate`` over a one-element array.

    Catalyst would otherwise collapse consecutive projections and substitute
    every parsed value into each check and into later filters, repeating the
    regular expressions many times per row.  A generator is not collapsed and
    filters on its output are not pushed below it.
    """
    return df.selectExpr("inline(array(struct(*)))")


def once(df: DataFrame) -> DataFrame:
    """Evaluate a projection once, as ``materialize`` does, without copying its rows.

    Filters may still be pushed below, so this is only for stages that ``materialize`` follows.
    """
    return df.selectExpr("*", "explode(array(0)) as __once").drop("__once")


def listed_files(files: DataFrame) -> DataFrame:
    """What ``validate_feed`` needs to know of each judged file."""
    return files.select(
        F.col("file_path").alias("__file"),
        F.col("columns").alias("__columns"),
        F.array_join(F.array_sort("columns"), ",").alias("__column_names"),
        (F.col("status") == F.lit(OK)).alias(FILE_OK),
    )


def _parse_stage(contract: FeedContract, df: DataFrame) -> tuple[DataFrame, dict]:
    """Strip, then parse, every physical source column once.

    Returns the frame and, per source column, the names of its parsed value,
    invalid flag and emptiness flag.
    """
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    kinds: dict[str, str] = {}
    for f in contract.fields:
        for src in f.sources:
            if src in dtypes:
                kinds.setdefault(src, f.kind)
    stripped = {src: f"__s_{i}" for i, src in enumerate(kinds) if isinstance(dtypes[src], StringType)}
    staged = once(df.selectExpr("*", *[f"{strip_text(name(src))} as {n}" for src, n in stripped.items()]))
    names, exprs = {}, []
    for i, (src, kind) in enumerate(kinds.items()):
        pre = stripped.get(src)
        value, bad = PARSERS[kind](name(src), dtypes[src], pre)
        empty = f"({pre} is null)" if pre else is_empty(name(src), dtypes[src])
        names[src] = (f"__v_{i}", f"__b_{i}", f"__e_{i}")
        exprs += [f"{value} as __v_{i}", f"{bad} as __b_{i}", f"{empty} as __e_{i}"]
    parsed = staged.selectExpr("*", *exprs).drop(*stripped.values())
    return once(parsed), names


def _field_stage(contract: FeedContract, df: DataFrame, names: dict) -> tuple[DataFrame, dict]:
    """Resolve aliases into one typed value per field, with invalid, conflict and exact value."""
    exprs, out = [], {}
    for i, f in enumerate(contract.fields):
        parsed = [names[src] for src in f.sources if src in names]
        target = contract.spark_type(f)
        cols = (f"__f_{i}", f"__fb_{i}", f"__fc_{i}", f"__fx_{i}")
        out[f.name] = cols
        if not parsed:
            exprs += [f"cast(null as {target}) as {cols[0]}", f"false as {cols[1]}", f"false as {cols[2]}", f"cast(null as {target}) as {cols[3]}"]
            continue
        bad = " or ".join(b for _, b, _ in parsed)
        first = f"coalesce({', '.join(v for v, _, _ in parsed)})" if len(parsed) > 1 else parsed[0][0]
        if f.kind == "numeric":
            typed = f"try_cast({first} as {target})"
            invalid = f"({bad} or ({first} is not null and {typed} is null))"
        else:
            typed = f"cast({first} as {target})"
            invalid = f"({bad})"
        clash = "false"
        if len(parsed) > 1:
            values = ", ".join(v for v, _, _ in parsed)
            clash = f"(not {invalid} and size(array_distinct(array_compact(array({values})))) > 1)"
        # Range and sign checks use the exact parsed value, before rounding to the target scale.
        exprs += [
            f"case when not {invalid} then {typed} end as {cols[0]}",
            f"{invalid} as {cols[1]}",
            f"{clash} as {cols[2]}",
            f"case when not {invalid} then {first} end as {cols[3]}",
        ]
    return once(df.selectExpr("*", *exprs)), out


def validate_feed(contract: FeedContract, df: DataFrame, raw: list[str], payload: bool = True) -> DataFrame:
    """Typed fields, ``issues`` (warnings), ``__errors``, ``payload_hash`` and, with ``payload``, the quarantine payload.

    ``df`` is the landed table joined to its ``listed_files`` and ``raw`` names
    the landed table's payload columns.
    """
    parsed, names = _parse_stage(contract, df.selectExpr("*", "coalesce(__columns, cast(array() as array<string>)) as __cols"))
    staged, fcols = _field_stage(contract, parsed, names)
    fields: dict[str, str] = {}
    errors: list[str] = []
    warnings: list[str] = []
    for f in contract.fields:
        v, bad, conflict, exact = fcols[f.name]
        fields[f.name] = v
        errors.append(_when(bad, f"INVALID_TYPE:{f.name}"))
        errors.append(_when(conflict, f"ALIAS_CONFLICT:{f.name}"))
        (errors if f.required else warnings).append(_when(f"{v} is null", f"MISSING:{f.name}"))
        if f.enum:
            allowed = ", ".join(lit(x) if isinstance(x, str) else str(x) for x in f.enum)
            errors.append(_when(f"{v} is not null and {v} not in ({allowed})", f"UNKNOWN_VALUE:{f.name}"))
        if f.bounds:
            lo, hi = f.bounds
            errors.append(_when(f"{exact} is not null and not ({exact} between {lo} and {hi})", f"OUT_OF_RANGE:{f.name}"))
        if f.review_negative:
            warnings.append(_when(f"{exact} < 0", f"NEGATIVE_REVIEW:{f.name}"))

    if contract.unit_columns:
        stated = fields["temp_unit"]
        named = [(unit, f"(not {names[col][2]})") for col, unit in contract.unit_columns if col in names]
        if named:
            any_named = " or ".join(p for _, p in named)
            both = " and ".join(p for _, p in named) if len(named) > 1 else "false"
            disagree = " or ".join(f"({p} and {stated} is not null and {stated} != {lit(u)})" for u, p in named)
            errors.append(_when(f"({both}) or {disagree}", "UNIT_METADATA_CONFLICT"))
            from_name = "case " + " ".join(f"when {p} then {lit(u)}" for u, p in named) + " end"
            fill = f"({stated} is null and ({any_named}))"
            warnings.append(_when(fill, "UNIT_FROM_COLUMN"))
            fields["temp_unit"] = f"case when {fill} then {from_name} else {stated} end"

    version = schema_version_sql(contract, f"cast({name(contract.partition)} as string)")
    coded = materialize(
        staged.selectExpr(
            *[f"{fields[n]} as {name(n)}" for n in contract.field_names],
            name(contract.partition),
            name(LANDING_FILE),
            name(LANDING_ROW),
            f"{version} as schema_version",
            f"{_sorted_codes(warnings)} as issues",
            f"{payload_hash(raw, "coalesce(__column_names, '')")} as payload_hash",
            f"{_sorted_codes(errors)} as {ERRORS}",
            FILE_OK,
            *[f"{name(c)} as {name('__raw_' + c)}" for c in raw if payload],
            "__cols",
        )
    )
    columns = [*[name(c) for c in contract_columns(contract)], ERRORS, FILE_OK]
    if payload:
        # Only rows with errors have one.
        text = payload_json(["__raw_" + c for c in raw], "__cols", keys=raw)
        columns.append(f"case when size({ERRORS}) > 0 then {text} end as {PAYLOAD}")
    return coded.selectExpr(*columns)


def schema_version_sql(contract: FeedContract, partition_value: str) -> str:
    if not contract.versions:
        return "'v1'"
    cases = " ".join(
        f"when {partition_value} < {lit(v.before)} then {lit(v.name)}" if v.before else f"when true then {lit(v.name)}"
        for v in contract.versions
    )
    return f"(case {cases} end)"


def validated_rows(tables: Tables, contract: FeedContract, where: Column | None = None, payload: bool = True) -> DataFrame:
    """Every landed row of a feed, validated, with ``__file_ok`` from the file inventory.

    ``where`` restricts the landed rows before validation to some partitions, so the predicate reaches
    the scan.  Without ``payload`` the rows can be accepted and counted, but not quarantined.
    """
    landed = tables.feed(contract)
    if where is not None:
        landed = landed.filter(where)
    landed = tables.spread(landed)
    inv = broadcast_if(listed_files(file_inventory(tables, contract, where)), tables.file_counts().get(contract.feed, 0))
    joined = landed.join(inv, landed[LANDING_FILE] == inv["__file"], "left")
    return validate_feed(contract, joined, raw_columns(contract, landed), payload)


def contract_columns(contract: FeedContract) -> list[str]:
    """Output columns of an accepted raw table."""
    return list(contract.field_names) + [contract.partition, LANDING_FILE, LANDING_ROW, "schema_version", "issues", "payload_hash"]


def accepted_rows(validated: DataFrame, contract: FeedContract) -> DataFrame:
    """Error-free rows of files that were accepted whole."""
    return validated.filter(F.col(FILE_OK) & (F.size(ERRORS) == 0)).select(*contract_columns(contract))


def quarantined_rows(validated: DataFrame, contract: FeedContract) -> DataFrame:
    """Rows with at least one error, from accepted files, with reasons and the raw payload."""
    return validated.filter(F.col(FILE_OK) & (F.size(ERRORS) > 0)).select(
        F.lit(contract.feed).alias("feed"),
        F.col(LANDING_FILE).alias("source_file"),
        F.col(LANDING_ROW).alias("source_row"),
        F.col(ERRORS).alias("reasons"),
        F.col(PAYLOAD).alias("payload"),
    )


def audited_files(validated: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per landed file of ``inventory``: status, row counts (zero when rejected), version and drift."""
    counts = validated.groupBy(F.col(LANDING_FILE).alias("file_path")).agg(F.count(F.lit(1)).alias("__observed"), F.count_if(F.size(ERRORS) == 0).alias("__accepted"))
    held = lambda rows: F.when(F.col("status") == OK, F.coalesce(rows, F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    observed, accepted = held("__observed"), held("__accepted")
    return inventory.join(counts, "file_path", "left").select(
        F.col("file_path").alias("source_file"),
        "feed",
        "partition",
        "status",
        observed.alias("observed_rows"),
        accepted.alias("accepted_rows"),
        (observed - accepted).alias("rejected_rows"),
        "bytes",
        "schema_version",
        "extra_columns",
        "missing_columns",
    )
