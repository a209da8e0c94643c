"""Load invoice lines into the stored retail tables and run maintenance jobs on copies of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, shiftrightunsigned, when, xxhash64

from normalform.execution import materialize, materialize_all, resolve_output_path
from normalform.operators import constraints
from normalform.operators.columns import key_as_text, union_with_label
from normalform.operators.dedup import keep_first
from normalform.operators.joins import with_membership
from normalform.operators.merge import find_discarded_values, rows_to_insert
from normalform.plans.exports import export_files, count_table_rows
from normalform.plans.retail import model
from normalform.schema import TableSpec
from normalform.sinks.table_set import TableSet
from normalform.sources.tables import ROW_NO, read_table

# Specs of the stored tables, parent tables first. These tables store customer_id as BIGINT.
STORED_TABLE_SPECS = {
    "stored_customers": model.CUSTOMERS.with_type("customer_id", "BIGINT"),
    "stored_products": model.PRODUCTS,
    "stored_invoices": model.INVOICES.with_type("customer_id", "BIGINT"),
    "stored_details": model.ORDER_DETAILS,
}
REJECTED_ROWS = "rejected_rows"


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in STORED_TABLE_SPECS}


def load_lines(flat_df: DataFrame, target: TableSet) -> DataFrame:
    """Normalize `flat_df` into the four tables of `target` in one commit, skipping existing keys.

    Rows that violate a constraint are written to rejected_rows with the reason. Returns each
    table's row count before and after the load, and its rejected, skipped and inserted counts.
    """
    incoming_tables = model.normalize(flat_df, for_database=True)
    txn = target.begin()
    stored_tables = {name: txn.read(name) for name in STORED_TABLE_SPECS}
    classified = materialize_all(
        {
            name: _classify_incoming_rows(
                incoming_tables[spec.name], stored_tables[name], spec
            )
            for name, spec in STORED_TABLE_SPECS.items()
        }
    )

    outcome, rejected_by_table = col("outcome"), {}
    for name, spec in STORED_TABLE_SPECS.items():
        inserted_df = classified[name].where(outcome == "inserted")
        txn.append(name, inserted_df.select(*constraints.cast_to_declared_types(spec)))
        invalid_df = classified[name].where(outcome == "rejected")
        rejected_by_table[name] = invalid_df.select(
            "problem.*", constraints.row_as_json(spec).alias("row")
        )
    rejected_df = union_with_label(rejected_by_table)
    txn.append(
        REJECTED_ROWS,
        rejected_df.subtract(txn.read_or_empty(REJECTED_ROWS, rejected_df)),
    )
    txn.commit()

    outcome_counts = [
        count_if(outcome == o).alias(o) for o in ("rejected", "skipped", "inserted")
    ]
    return (
        count_table_rows(stored_tables, "rows_before")
        .join(
            union_with_label(
                {name: df.agg(*outcome_counts) for name, df in classified.items()}
            ),
            "table_name",
        )
        .join(
            count_table_rows(
                {name: txn.read(name) for name in STORED_TABLE_SPECS}, "rows_after"
            ),
            "table_name",
        )
    )


def retail_load_stored(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load retail_rows into copies of the four stored tables. The load is idempotent."""
    target = TableSet(spark, resolve_output_path(spark, output, "retail-load"))
    target.seed(read_stored_tables(spark, data_dir))
    return load_lines(read_table(spark, data_dir, "retail_rows"), target)


def retail_conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast order details to their declared types and report violations in `problem`."""
    details = model.build_exact_order_details(
        read_table(spark, data_dir, "retail_rows")
    )
    problem = (
        when(col("problem.rule") == constraints.TOO_LONG, "key_too_long")
        .when(col("problem.column_name") == "quantity", "quantity_overflow")
        .when(col("problem.column_name") == "unit_price", "price_overflow")
    )
    return constraints.conform_to_spec(details, model.ORDER_DETAILS).withColumn(
        "problem", problem
    )


def products_insert_ignore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new products into a copy of the stored table and return it with each row's `origin`."""
    target = TableSet(spark, resolve_output_path(spark, output, "products"))
    target.seed({"stored_products": read_table(spark, data_dir, "stored_products")})
    incoming_df = model.products(read_table(spark, data_dir, "retail_rows"))

    txn = target.begin()
    stored_df = txn.read("stored_products")
    inserted_df = materialize(
        rows_to_insert(stored_df, incoming_df, model.PRODUCTS.primary_key)
    )
    txn.append("stored_products", inserted_df)
    txn.commit()
    loaded_df = union_with_label(
        {"stored": stored_df, "inserted": inserted_df}, "origin"
    )
    return loaded_df.select(*stored_df.columns, "origin")


def retail_load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming values that a load silently discards because their key already exists."""
    lines = model.fill_missing_values(read_table(spark, data_dir, "retail_rows"))
    compared_columns = {
        "stored_customers": "country",
        "stored_products": "description",
        "stored_invoices": "customer_id",
    }
    conflicts = {}
    for name, column in compared_columns.items():
        [key] = STORED_TABLE_SPECS[name].primary_key
        incoming_df = keep_first(lines.select(key, column, ROW_NO), [key], ROW_NO)
        discarded_df = find_discarded_values(
            read_table(spark, data_dir, name), incoming_df, key, column
        )
        conflicts[name] = discarded_df.select(
            col(key).cast("string").alias("key_value"),
            col("stored_value").cast("string"),
            col(column).cast("string").alias("incoming_value"),
            ROW_NO,
        )
    return union_with_label(conflicts)


def stored_prune_orphans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write copies of the stored invoices and details that satisfy their foreign keys.

    Orphan rows, including the details of orphaned invoices, are written in full to one quarantine
    table per source table. Returns the keys of the removed rows with the reason.
    """
    stored_tables = read_stored_tables(spark, data_dir)
    reason = col("reason")

    flagged_invoices = with_membership(
        stored_tables["stored_invoices"],
        stored_tables["stored_customers"].select("customer_id"),
        "has_customer",
    )
    is_orphan = col("customer_id").isNotNull() & ~col("has_customer")
    invoices = flagged_invoices.withColumn(
        "reason", when(is_orphan, "no_customer")
    ).drop("has_customer")
    invoices = materialize(invoices)

    details = materialize(
        with_membership(
            stored_tables["stored_details"],
            stored_tables["stored_products"].select("stock_code"),
            "has_product",
        )
        .join(
            invoices.select("invoice_no", reason.isNull().alias("stays")),
            "invoice_no",
            "left",
        )
        .select(
            *stored_tables["stored_details"].columns,
            when(col("stays").isNull(), "no_invoice")
            .when(~col("stays"), "invoice_removed")
            .when(~col("has_product"), "no_product")
            .alias("reason"),
        )
    )

    tables = {}
    for name, df in {"stored_invoices": invoices, "stored_details": details}.items():
        tables[name] = df.where(reason.isNull()).drop("reason")
        tables[f"{name}_quarantine"] = df.where(reason.isNotNull())
    exported_tables = export_files(
        spark, tables, resolve_output_path(spark, output, "pruned")
    )

    null_stock_code = lit(None).cast("string").alias("stock_code")
    removed_by_table = {
        name: exported_tables[f"{name}_quarantine"].select(
            "invoice_no", stock_code, "reason"
        )
        for name, stock_code in {
            "stored_invoices": null_stock_code,
            "stored_details": "stock_code",
        }.items()
    }
    return union_with_label(removed_by_table)


def referential_sample(
    spark: SparkSession, data_dir: str, output: str | None = None, share: float = 0.1
) -> DataFrame:
    """Write a fraction (`share`) of the stored invoices with their details, customers and products.

    Invoices are sampled by a hash of the invoice number, so the selection is stable across reruns
    and when rows are added. Returns the key of every sampled row.
    """
    stored_tables = read_stored_tables(spark, data_dir)
    is_sampled = shiftrightunsigned(xxhash64("invoice_no"), 32) < int(share * 2**32)

    def get_referenced_rows(
        parent_table: str, child_df: DataFrame, join_key: str
    ) -> DataFrame:
        return stored_tables[parent_table].join(
            child_df.select(join_key).distinct(), join_key, "left_semi"
        )

    invoices = stored_tables["stored_invoices"].where(is_sampled)
    # Details also have invoice_no, so most are filtered out during the scan, before the join.
    details = (
        stored_tables["stored_details"]
        .where(is_sampled)
        .join(invoices, "invoice_no", "left_semi")
    )
    tables = {
        "stored_customers": get_referenced_rows(
            "stored_customers", invoices, "customer_id"
        ),
        "stored_products": get_referenced_rows(
            "stored_products", details, "stock_code"
        ),
        "stored_invoices": invoices,
        "stored_details": details,
    }
    exported_tables = export_files(
        spark, tables, resolve_output_path(spark, output, "sample")
    )
    keys = {
        name: key_as_text(spec.primary_key, 2)
        for name, spec in STORED_TABLE_SPECS.items()
    }
    return union_with_label(
        {name: exported_tables[name].select(*key) for name, key in keys.items()}
    )


def _classify_incoming_rows(
    incoming_df: DataFrame, stored_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add `problem` (first constraint violation) and `outcome` (rejected, skipped or inserted)."""
    outcome = (
        when(col("problem").isNotNull(), "rejected")
        .when(col("is_stored"), "skipped")
        .otherwise("inserted")
    )
    return (
        with_membership(incoming_df, stored_df.select(*spec.primary_key), "is_stored")
        .withColumn("problem", constraints.first_violation(spec))
        .withColumn("outcome", outcome)
    )
