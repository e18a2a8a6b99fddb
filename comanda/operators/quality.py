"""Cleaning and validation of landed feed lines.

Two validators exist and disagree on purpose. The lenient one (:func:`clean_table`) is what the
daily load uses: normalise, drop rows with any missing value, drop negative measures. The
strict one (:func:`validate_records`) checks the five sales fields record by record: present
and non-blank, a positive whole quantity and a non-negative amount. Both are plain column
expressions, so a validator costs one projection and a filter in the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.cells import (
    int_cell,
    iso_date_or_fail,
    null_tokens,
    number_cell,
    present,
)
from comanda.operators.quantiles import median, value_counts

SALES_COLUMNS = ["fecha", "tienda", "producto", "cantidad", "total"]
STOCK_COLUMNS = ["fecha", "tienda", "producto", "stock"]
KEY_COLUMNS = ["fecha", "tienda", "producto"]

# Measure column that must not be negative, per table type.
MEASURES = {"sales": "total", "inventory": "stock"}

# Strict-validation rules, in the order a row is tested.
STRICT_RULES = [
    "missing_fecha",
    "missing_tienda",
    "missing_producto",
    "missing_cantidad",
    "missing_total",
    "bad_cantidad",
    "bad_total",
    "cantidad_not_positive",
    "total_negative",
]


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; values are untouched."""
    return df.toDF(*[c.lower() for c in df.columns])


def drop_duplicate_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` (all by default); nulls compare equal."""
    return df.select(*columns).distinct() if columns else df.distinct()


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows with a value in every column; a NaN in a floating column counts as missing."""
    return df.dropna(how="any")


def filter_non_negative(df: DataFrame, table_type: str = "sales") -> DataFrame:
    """Rows whose measure (``total`` for sales, ``stock`` otherwise) is a number at least 0."""
    measure = F.col(MEASURES.get(table_type, "stock"))
    keep = measure >= 0
    if dict(df.dtypes)[MEASURES.get(table_type, "stock")] in ("double", "float"):
        keep = keep & ~F.isnan(measure)
    return df.where(keep)


def type_cells(
    df: DataFrame, integers: list[str] = (), numbers: list[str] = (), keep: list[str] = ()
) -> DataFrame:
    """Read raw text cells into types: missing tokens become null in every column, integer
    columns take whole-number text and number columns finite decimal text; ``keep`` columns
    pass through untouched."""
    out = []
    for c in df.columns:
        if c in keep:
            out.append(F.col(c))
        elif c in integers:
            out.append(int_cell(c).alias(c))
        elif c in numbers:
            out.append(number_cell(c).alias(c))
        else:
            out.append(null_tokens(c).alias(c))
    return df.select(*out)


def parse_dates(df: DataFrame, column: str = "fecha") -> DataFrame:
    """Parse ``yyyy-MM-dd`` text into a date; other non-null text fails the job."""
    return df.withColumn(column, iso_date_or_fail(null_tokens(column), column))


def normalize_table(
    df: DataFrame, integers: list[str] = ("stock",), numbers: list[str] = (), date: str = "fecha"
) -> DataFrame:
    """Lower-case headers, type the cells, keep distinct rows, then parse the dates."""
    df = lowercase_columns(df)
    df = type_cells(df, integers=list(integers), numbers=list(numbers))
    return parse_dates(df.distinct(), date)


def clean_table(df: DataFrame, table_type: str = "inventory") -> DataFrame:
    """The lenient cleaner: normalise, drop incomplete rows, drop negative measures.

    Zero measures and whitespace-only names are kept."""
    if table_type == "sales":
        df = normalize_table(df, integers=["cantidad"], numbers=["total"])
    else:
        df = normalize_table(df, integers=["stock"])
    return filter_non_negative(drop_null_rows(df), table_type)


def require_fields(df: DataFrame, fields: list[str] = SALES_COLUMNS) -> DataFrame:
    """Rows whose required fields are all present and not blank; an absent column fails all."""
    if any(f not in df.columns for f in fields):
        return df.where(F.lit(False))
    cond = F.lit(True)
    for f in fields:
        cond = cond & present(f)
    return df.where(cond)


def unusual_prices(sales: DataFrame, factor: float = 5) -> DataFrame:
    """Sales whose unit price is over ``factor`` times their product's median price, or below that part of it.

    Rows without a positive quantity have no price and take no part."""
    priced = sales.where("cantidad > 0").withColumn("price", F.col("total") / F.col("cantidad"))
    usual = value_counts(priced, ["producto"], "price").groupBy("producto").agg(median("price").alias("usual_price"))
    odd = (F.col("price") > factor * F.col("usual_price")) | (F.col("price") < F.col("usual_price") / factor)
    return priced.join(usual, "producto").where(odd).select(*sales.columns, "price", "usual_price")


def numeric_ranges_ok(quantity: str = "cantidad", amount: str = "total") -> Column:
    """A positive whole quantity and a finite, non-negative amount."""
    return F.coalesce((int_cell(quantity) > 0) & (number_cell(amount) >= 0), F.lit(False))


def check_numeric_ranges(df: DataFrame) -> DataFrame:
    """Rows whose quantity is a whole number above 0 and whose amount is at least 0."""
    return df.where(numeric_ranges_ok())


def strict_rejection(columns: list[str] | None = None) -> Column:
    """The first strict rule a sales row fails, or null when it passes."""
    cols = columns or SALES_COLUMNS

    def missing(c: str) -> Column:
        return ~present(c) if c in cols else F.lit(True)

    qty = int_cell("cantidad") if "cantidad" in cols else F.lit(None)
    amount = number_cell("total") if "total" in cols else F.lit(None)
    return (
        F.when(missing("fecha"), "missing_fecha")
        .when(missing("tienda"), "missing_tienda")
        .when(missing("producto"), "missing_producto")
        .when(missing("cantidad"), "missing_cantidad")
        .when(missing("total"), "missing_total")
        .when(qty.isNull(), "bad_cantidad")
        .when(amount.isNull(), "bad_total")
        .when(qty <= 0, "cantidad_not_positive")
        .when(amount < 0, "total_negative")
    )


def validate_records(df: DataFrame) -> DataFrame:
    """The strict validator: rows passing every rule, values unchanged; extra columns ignored."""
    return df.where(strict_rejection(df.columns).isNull())


def rejection_counts(df: DataFrame) -> DataFrame:
    """Rows per first failed strict rule, with ``accepted`` for passing rows."""
    rule = F.coalesce(strict_rejection(df.columns), F.lit("accepted"))
    return df.groupBy(rule.alias("rule")).agg(F.count(F.lit(1)).alias("rows"))



# The same results as DuckDB SQL, for the raw-line filters, used by tests over the landed tables.
def _sql_rules() -> dict[str, str]:
    from comanda.functions.cells import sql_int, sql_null_tokens, sql_number, sql_present

    ranges = f"coalesce({sql_int('cantidad')} > 0 AND {sql_number('total')} >= 0, false)"
    fields = " AND ".join(sql_present(c) for c in SALES_COLUMNS)
    reasons = "CASE " + " ".join(
        f"WHEN NOT {sql_present(c)} THEN 'missing_{c}'" for c in SALES_COLUMNS
    ) + (
        f" WHEN {sql_int('cantidad')} IS NULL THEN 'bad_cantidad'"
        f" WHEN {sql_number('total')} IS NULL THEN 'bad_total'"
        f" WHEN {sql_int('cantidad')} <= 0 THEN 'cantidad_not_positive'"
        f" WHEN {sql_number('total')} < 0 THEN 'total_negative' ELSE 'accepted' END"
    )
    typed_stock = (
        f"SELECT DISTINCT CAST({sql_null_tokens('fecha')} AS DATE) AS fecha, "
        f"{sql_null_tokens('tienda')} AS tienda, {sql_null_tokens('producto')} AS producto, "
        f"{sql_int('stock')} AS stock FROM stock_counts_raw"
    )
    return {
        "CHECK_NUMERIC_RANGES_SQL": f"SELECT * FROM pos_sales_raw WHERE {ranges}",
        "REQUIRE_FIELDS_SQL": f"SELECT * FROM pos_sales_raw WHERE {fields}",
        "VALIDATE_RECORDS_SQL": f"SELECT * FROM pos_sales_raw WHERE {fields} AND {ranges}",
        "REJECTION_COUNTS_SQL": (
            f"SELECT {reasons} AS rule, count(*) AS rows FROM pos_sales_raw GROUP BY 1"
        ),
        "NORMALIZE_TABLE_SQL": typed_stock,
        "CLEAN_TABLE_SQL": (
            f"SELECT * FROM ({typed_stock}) WHERE fecha IS NOT NULL AND tienda IS NOT NULL "
            "AND producto IS NOT NULL AND stock IS NOT NULL AND stock >= 0"
        ),
    }


_RULES_SQL = _sql_rules()
CHECK_NUMERIC_RANGES_SQL = _RULES_SQL["CHECK_NUMERIC_RANGES_SQL"]
REQUIRE_FIELDS_SQL = _RULES_SQL["REQUIRE_FIELDS_SQL"]
VALIDATE_RECORDS_SQL = _RULES_SQL["VALIDATE_RECORDS_SQL"]
REJECTION_COUNTS_SQL = _RULES_SQL["REJECTION_COUNTS_SQL"]
NORMALIZE_TABLE_SQL = _RULES_SQL["NORMALIZE_TABLE_SQL"]
CLEAN_TABLE_SQL = _RULES_SQL["CLEAN_TABLE_SQL"]
DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT fecha, tienda, producto, cantidad, total FROM pos_sales_raw"
DROP_NULL_ROWS_SQL = (
    "SELECT * FROM pos_sales_raw WHERE source_file IS NOT NULL AND line_no IS NOT NULL AND "
    "received_at IS NOT NULL AND fecha IS NOT NULL AND tienda IS NOT NULL AND producto IS NOT "
    "NULL AND cantidad IS NOT NULL AND total IS NOT NULL"
)
FILTER_NON_NEGATIVE_SQL = "SELECT * FROM sales_ledger WHERE total >= 0 AND NOT isnan(total)"
