"""Quarterly fare archives: members, drifting CSV headers, parsing and load status.

An archive is held as text lines (``archive, member, member_no, line_no,
line``). Its CSV member is the first member, by position, whose name ends in
``.csv`` in any case; that member's first line is the header. Header names
drift between releases, so each of the nine fare columns is resolved per
archive to the first alias the header carries, and every data line is read by
position against its own archive's header.

Per-archive tables (one row per archive) meet the lines through joins on the
archive name; an archive can hold a large share of all lines, so these joins
rely on adaptive execution to broadcast the small side or split the skewed one,
and every per-archive summary is an aggregation that combines map-side.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header aliases per fare column, first present wins (matched case-sensitively).
HEADER_ALIASES = {
    "year": ["Year", "YEAR"],
    "quarter": ["Quarter", "QUARTER"],
    "origin": ["Origin", "ORIGIN"],
    "dest": ["Dest", "DEST", "OriginDest"],
    "airline_id": ["AirlineID", "AIRLINE_ID", "OpCarrierID"],
    "carrier": ["UniqueCarrier", "UNIQUE_CARRIER", "OpCarrier", "Carrier"],
    "mkt_fare_usd": ["MktFare", "MKT_FARE", "ItinFare", "ITIN_FARE"],
    "passengers": ["Passengers", "PASSENGERS"],
    "distance_miles": ["Distance", "DISTANCE", "MktDistance", "MKT_DISTANCE"],
}
TARGETS = list(HEADER_ALIASES)
OPTIONAL_TARGETS = {"airline_id"}
INTEGER_TARGETS = ["year", "quarter", "airline_id", "passengers", "distance_miles"]
TEXT_TARGETS = ["origin", "dest", "carrier"]

FARE_COLUMNS = [
    "year",
    "quarter",
    "origin",
    "dest",
    "airline_id",
    "carrier",
    "mkt_fare_usd",
    "passengers",
    "distance_miles",
    "loaded_at",
]

# Splits on commas that are outside double quotes.
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# The period in an archive's name: `..._2024_q1_...`, or `..._2024_1.zip` at its end.
_ARCHIVE_PERIOD = r"_(\d{4})_(?:q(?=\d+_)|(?=[1-4]\.zip$))(\d+)"


def archive_year(archive: str | Column = "archive") -> Column:
    col = F.col(archive) if isinstance(archive, str) else archive
    return F.regexp_extract(col, _ARCHIVE_PERIOD, 1).try_cast("long")


def archive_quarter(archive: str | Column = "archive") -> Column:
    col = F.col(archive) if isinstance(archive, str) else archive
    return F.regexp_extract(col, _ARCHIVE_PERIOD, 2).try_cast("long")


def select_archives(
    lines: DataFrame, year: int | None = None, quarters: Iterable[int] | None = None
) -> DataFrame:
    """Rows of the archives whose name carries the wanted year and quarters; default all."""
    out = lines
    if year is not None:
        out = out.where(archive_year() == F.lit(int(year)))
    if quarters is not None:
        out = out.where(archive_quarter().isin([int(q) for q in quarters]))
    return out


def raw_fields(line: Column) -> Column:
    """CSV fields of a line as written, split on commas outside double quotes.

    Lines without a quote take the plain comma split; only quoted lines pay for
    the quote-aware pattern.
    """
    return F.when(F.instr(line, '"') > 0, F.split(line, _CSV_SPLIT, -1)).otherwise(
        F.split(line, ",", -1)
    )


def unquote(x: Column) -> Column:
    """A field's value: surrounding double quotes removed and doubled quotes undone."""
    return F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
        F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(x)


def csv_fields(line: Column) -> Column:
    """All fields of a line, unquoted (used for header lines)."""
    return F.transform(raw_fields(line), unquote)


def archive_list(lines: DataFrame) -> DataFrame:
    """One row per archive."""
    return lines.select("archive").distinct()


def csv_members(lines: DataFrame) -> DataFrame:
    """Per archive that has one, the position of its CSV member; members' first lines suffice."""
    return (
        lines.where(F.lower(F.col("member")).endswith(".csv"))
        .groupBy("archive")
        .agg(F.min("member_no").alias("member_no"))
    )


def archive_headers(lines: DataFrame) -> DataFrame:
    """Per archive with a CSV member: header names, field count, and each target's position.

    ``pos_<target>`` is the 1-based position of the first alias present, null
    when none is; ``src_<target>`` is that alias.
    """
    first_lines = lines.where(F.col("line_no") == 1)
    header_lines = first_lines.join(csv_members(first_lines), ["archive", "member_no"])
    names = header_lines.select(
        "archive", "member_no", csv_fields(F.col("line")).alias("names")
    )
    cols = [F.col("archive"), F.col("member_no"), F.size("names").alias("n_fields")]
    for target, aliases in HEADER_ALIASES.items():
        src = None
        for alias in aliases:
            present = F.array_contains(F.col("names"), F.lit(alias))
            src = F.when(present, F.lit(alias)) if src is None else src.when(present, F.lit(alias))
        cols.append(src.alias(f"src_{target}"))
    with_src = names.select(*cols, "names")
    return with_src.select(
        "archive",
        "member_no",
        "n_fields",
        *[F.col(f"src_{t}") for t in TARGETS],
        *[
            F.when(
                F.col(f"src_{t}").isNotNull(),
                F.array_position(F.col("names"), F.col(f"src_{t}")),
            ).alias(f"pos_{t}")
            for t in TARGETS
        ],
    )


def resolve_headers(lines: DataFrame) -> DataFrame:
    """One row per archive with a CSV member and fare column: the header chosen and its position."""
    heads = archive_headers(lines)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("target"),
                    F.col(f"src_{t}").alias("source_header"),
                    F.col(f"pos_{t}").cast("long").alias("position"),
                )
                for t in TARGETS
            ]
        )
    )
    return heads.select("archive", stacked.alias("h")).select("archive", "h.*")


def _integer(text: Column) -> tuple[Column, Column]:
    """Value of an integer field written plainly or with a zero fraction, and a readability flag.

    Plain integers take the fast cast; only the rest are read as decimals.
    """
    plain = text.try_cast("long")
    d = F.when(plain.isNull(), text.try_cast("decimal(38,9)"))
    whole = d.isNotNull() & (d == F.floor(d))
    ok = text.isNull() | plain.isNotNull() | whole
    return F.coalesce(plain, F.when(whole, d.cast("long"))), ok


def parse_lines(lines: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Every data line of every archive's CSV member, read against that archive's header.

    Adds ``_bad`` (field count differs from the header's, or a number cannot be
    read) next to the typed fare columns. Fields that are empty are null; text
    stays as written. The nine fields are cut out in one projection and typed in
    the next, so each is extracted once per line.
    """
    heads = archive_headers(lines)
    data = lines.where(F.col("line_no") > 1).join(heads, ["archive", "member_no"])
    split = data.select(
        "archive",
        "line_no",
        "n_fields",
        raw_fields(F.col("line")).alias("_f"),
        *[F.col(f"pos_{t}") for t in TARGETS],
    )

    def field(t: str) -> Column:
        raw = F.when(
            F.col(f"pos_{t}").isNotNull(),
            unquote(F.try_element_at(F.col("_f"), F.col(f"pos_{t}").cast("int"))),
        )
        return F.when(raw != "", raw).alias(f"_t_{t}")

    texts = split.select(
        "archive",
        "line_no",
        (F.size("_f") == F.col("n_fields")).alias("_count_ok"),
        *[field(t) for t in TARGETS],
    )
    out = [F.col("archive"), F.col("line_no")]
    ok = F.col("_count_ok")
    for t in INTEGER_TARGETS:
        value, readable = _integer(F.col(f"_t_{t}"))
        out.append(value.alias(t))
        ok = ok & readable
    fare_text = F.col("_t_mkt_fare_usd")
    fare = fare_text.try_cast("double")
    ok = ok & (fare_text.isNull() | fare.isNotNull())
    out.append(fare.alias("mkt_fare_usd"))
    for t in TEXT_TARGETS:
        out.append(F.col(f"_t_{t}").alias(t))
    stamp = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    out.append(stamp.alias("loaded_at"))
    out.append((~ok).alias("_bad"))
    return texts.select(*out)


def kept_fare(fare: Column, passengers: Column) -> Column:
    """Load filter: fare and passengers positive; null and NaN fail."""
    return F.coalesce((fare > 0) & ~F.isnan(fare) & (passengers > 0), F.lit(False))


def load_status(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per archive: year and quarter from its name, rows kept, and the error that failed it."""
    archives = archive_list(lines)
    heads = archive_headers(lines)
    per_archive = parsed.groupBy("archive").agg(
        F.min(F.when(F.col("_bad"), F.col("line_no"))).alias("_first_bad"),
        F.count_if(~F.col("_bad") & kept_fare(F.col("mkt_fare_usd"), F.col("passengers"))).alias(
            "_kept"
        ),
    )
    missing = None
    for t in TARGETS:
        if t in OPTIONAL_TARGETS:
            continue
        gap = F.when(F.col(f"src_{t}").isNull(), F.lit(f"missing column {t}"))
        missing = gap if missing is None else F.coalesce(missing, gap)
    joined = archives.join(heads, "archive", "left").join(per_archive, "archive", "left")
    error = (
        F.when(F.col("member_no").isNull(), F.lit("no CSV member"))
        .when(missing.isNotNull(), missing)
        .when(
            F.col("_first_bad").isNotNull(),
            F.concat(F.lit("unreadable line "), F.col("_first_bad").cast("string")),
        )
    )
    return joined.select(
        "archive",
        archive_year().alias("year"),
        archive_quarter().alias("quarter"),
        F.when(error.isNull(), F.coalesce(F.col("_kept"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("rows"),
        error.alias("error"),
    )


def archive_fares(
    lines: DataFrame, as_of: dt.datetime | Column, materialize: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Fare rows of the archives that parsed whole, and the per-archive load report.

    A row is kept when its fare and passengers are positive; repeats stay. An
    archive with no CSV member, a missing required column, or any bad line
    contributes no rows. With ``materialize`` the parsed lines are checkpointed
    once to the shared checkpoint folder, so the load report and the published
    rows read one parse, and a lost executor never forces a re-parse.
    """
    parsed = parse_lines(lines, as_of)
    if materialize:
        from farelens.session import shared_root

        shared_root(lines.sparkSession)
        parsed = parsed.checkpoint(eager=True)
    report = load_status(lines, parsed)
    loaded = report.where(F.col("error").isNull()).select("archive")
    rows = (
        parsed.join(loaded, "archive", "left_semi")
        .where(kept_fare(F.col("mkt_fare_usd"), F.col("passengers")))
        .select(*FARE_COLUMNS)
    )
    return rows, report


def header_drift(lines: DataFrame) -> DataFrame:
    """Per fare column and source header: archives using it, and the first and last release.

    A release is the year and quarter in the archive name; a null source header
    counts the archives that lack the column. Spotting a header first used by
    the newest release flags a naming change before it fails a load.
    """
    period = (archive_year() * 4 + archive_quarter() - 1).alias("_p")
    used = resolve_headers(lines).select("target", "source_header", period)
    agg = used.groupBy("target", "source_header").agg(
        F.count(F.lit(1)).alias("archives"), F.min("_p").alias("_first"), F.max("_p").alias("_last")
    )
    return agg.select(
        "target",
        "source_header",
        "archives",
        F.floor(F.col("_first") / 4).cast("long").alias("first_year"),
        (F.col("_first") % 4 + 1).cast("long").alias("first_quarter"),
        F.floor(F.col("_last") / 4).cast("long").alias("last_year"),
        (F.col("_last") % 4 + 1).cast("long").alias("last_quarter"),
    )
