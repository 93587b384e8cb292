"""Lossless ingestion of source system CSV extracts into the raw layer, using explicit schemas."""

import csv
from collections.abc import Container, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.operators.unions import union_all
from loanloom.session import run_concurrently
from loanloom.sources import files
from loanloom.sources.schemas import SOURCE_SCHEMAS, read_source, source_path
from loanloom.sources.swaps import DirectorySwap

_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    # UTC timestamps have a T and a Z; local timestamps have neither. Both are parsed without time zone conversion.
    "timestampNTZFormat": "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS]['Z']",
}

# Optional columns and their fallback expressions. A ledger without posting times is assumed to post at payment time.
_OPTIONAL_COLUMNS = {"posted_at": "paid_at"}

_CUSTOMER_COLUMNS = (
    "id string, name string, email string, phone_number string, country_id string, province_id string, "
    "city_id string, district_id string, is_borrower boolean, is_lender boolean, identity_card_type string"
)
_AUDIT_COLUMNS = "created_at timestamp_ntz, updated_at timestamp_ntz"

# These two sources may be split into one file per master table or code list. Each entry holds the file name, its
# schema, and expressions for the source columns that must be derived or renamed.
_EXTRACT_PARTS = {
    "customer_master": [
        (
            "individual",
            f"{_CUSTOMER_COLUMNS}, {_AUDIT_COLUMNS}",
            {"entity_type": "'individual'"},
        ),
        (
            "company",
            f"{_CUSTOMER_COLUMNS}, founded string, pic_name string, nib_number string, {_AUDIT_COLUMNS}",
            {"entity_type": "'company'"},
        ),
    ],
    "code_lookup": [
        (
            "movement_status",
            f"movement_id string, description string, {_AUDIT_COLUMNS}",
            {
                "code_set": "'movement_status'",
                "code": "movement_id",
                "label": "description",
            },
        ),
        (
            "status_map",
            "description_raw string, lifecycle_stage string, lifecycle_order int, is_terminal boolean, "
            "is_active_book boolean",
            {
                "code_set": "'status_map'",
                "code": "description_raw",
                "label": "lifecycle_stage",
            },
        ),
        (
            "loan_type",
            "loan_type_id string, loan_type_name string, loan_type_group string",
            {
                "code_set": "'loan_type'",
                "code": "loan_type_id",
                "label": "loan_type_name",
                "category": "loan_type_group",
            },
        ),
        (
            "partner",
            "partner_id string, partner_name string, channel_type string",
            {
                "code_set": "'partner'",
                "code": "partner_id",
                "label": "partner_name",
                "category": "channel_type",
            },
        ),
    ],
}


def read_csv(
    spark: SparkSession, path: str, schema: str, single_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory. Empty fields become null; a mismatched header or malformed value is an error.

    Fields may contain line breaks by default, so each file is read by a single task. Set ``single_line`` if they
    don't, which makes the files splittable. All lines must use the same line ending as the header. That line ending is
    passed to Spark explicitly to prevent it from normalizing line breaks inside fields.
    """
    first_line = spark.read.text(path, lineSep="\n").first()
    if first_line is None:
        raise ValueError(f"{path} has no header line")
    header = first_line.value
    declared_schema = StructType.fromDDL(schema)
    header_columns = {
        name.lower() for name in next(csv.reader([header.removeprefix("\ufeff")]))
    }
    fallbacks = {
        name: expr
        for name, expr in _OPTIONAL_COLUMNS.items()
        if name not in header_columns
    }
    reader = spark.read.schema(
        StructType([field for field in declared_schema if field.name not in fallbacks])
    )
    line_sep = "\r\n" if header.endswith("\r") else "\n"
    df = reader.options(
        **_CSV_OPTIONS, multiLine=not single_line, lineSep=line_sep
    ).csv(path)
    return df.selectExpr(
        *(f"{fallbacks.get(name, name)} AS {name}" for name in declared_schema.names)
    )


def read_extract(
    spark: SparkSession,
    csv_dir: str,
    source: str,
    paths: Mapping[str, str] | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read a source from ``<csv_dir>/<source>.csv``, or from its separate parts if there is no such file.

    ``paths`` overrides the location of any source or part, relative to ``csv_dir``.
    """

    def resolve_path(name: str) -> str:
        return f"{csv_dir}/{(paths or {}).get(name, f'{name}.csv')}"

    if source not in _EXTRACT_PARTS or files.exists(spark, resolve_path(source)):
        return read_csv(
            spark, resolve_path(source), SOURCE_SCHEMAS[source], single_line
        )
    parts = []
    for name, part_schema, derived_columns in _EXTRACT_PARTS[source]:
        df = read_csv(spark, resolve_path(name), part_schema, single_line)
        exprs = {column: column for column in df.columns} | derived_columns
        schema = StructType.fromDDL(SOURCE_SCHEMAS[source])
        parts.append(
            df.selectExpr(
                *(f"{exprs.get(column, 'NULL')} AS {column}" for column in schema.names)
            ).to(schema)
        )
    return union_all(parts)


def load_raw_layer(
    spark: SparkSession,
    csv_dir: str,
    raw_dir: str,
    paths: Mapping[str, str] | None = None,
    single_line: Container[str] = (),
) -> dict[str, DataFrame]:
    """Overwrite every raw table with its extract and return the tables. ``raw_dir`` then serves as a source directory.

    Each extract is parsed once into a staging directory. These are published only after all of them are complete, so
    a malformed extract leaves the previous load intact.

    Args:
        single_line: The sources whose fields contain no line breaks.
    """
    swaps = {
        source: DirectorySwap(spark, source_path(raw_dir, source))
        for source in SOURCE_SCHEMAS
    }
    staging_dirs = {source: swap.new_draft() for source, swap in swaps.items()}

    def stage_extract(source: str) -> None:
        read_extract(
            spark, csv_dir, source, paths, source in single_line
        ).write.parquet(staging_dirs[source])

    run_concurrently(spark, stage_extract, SOURCE_SCHEMAS)
    run_concurrently(
        spark,
        lambda source: swaps[source].publish(staging_dirs[source]),
        SOURCE_SCHEMAS,
    )
    return {source: read_source(spark, raw_dir, source) for source in SOURCE_SCHEMAS}
