"""Purchase reports, JSON export and search queries.

Each search builds its lookup table only if it is missing from the warehouse in ``output_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators import documents, reports, search
from tillwright.plans import reporting
from tillwright.plans.outputs import BUYER_NAMES, PRODUCTS_BY_NAME, REPORT, WORD_INDEX
from tillwright.schemas import CHANGE_LOG, ENTITIES, PRODUCTS
from tillwright.sources.json_lines import read_documents, write_documents
from tillwright.sources.scratch import create_scratch_folder
from tillwright.sources.tables import read_table
from tillwright.sources.warehouse import Warehouse, open_shop

# Default search terms.
EXAMPLE_WORDS = ("Ilvena", "DRAVOCK", "Ørvesk")
EXAMPLE_NAME = "Velmora Notes"
EXAMPLE_PREFIX = "Velmora"


def _open_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    return Warehouse(spark, output_dir).adopt(data_dir, *ENTITIES.values())


def product_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize and return the buyer report, which lists each product with its sorted buyer names."""
    return reporting.refresh_reports(
        _open_warehouse(spark, data_dir, output_dir), REPORT
    ).read(REPORT)


def product_customers_for_chosen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer lists only for products that have a product record in the change log."""
    product_changes = read_table(spark, data_dir, CHANGE_LOG).filter(
        "entity = 'product'"
    )
    return reports.get_product_customers_for(
        open_shop(spark, data_dir), product_changes
    )


def product_customer_pages(
    spark: SparkSession, data_dir: str, names_per_page: int = 1000
) -> DataFrame:
    """Paginate each product's buyer list, to support lists too large for a single value."""
    return reports.paginate_product_customers(
        open_shop(spark, data_dir), names_per_page
    )


def product_buyer_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize and return the buyer report with one row per product and buyer name."""
    return reporting.refresh_reports(
        _open_warehouse(spark, data_dir, output_dir), BUYER_NAMES
    ).read(BUYER_NAMES)


def customer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps purchased under each customer name, sorted by name."""
    return reports.customer_products(open_shop(spark, data_dir))


def customer_products_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps purchased under each customer name, matching names and apps case-insensitively."""
    return reports.customer_products_ignore_case(open_shop(spark, data_dir))


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer contact details with city and state looked up by zip."""
    return reports.customer_directory(open_shop(spark, data_dir))


def order_line_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per order line, with its customer, app and order total."""
    return reports.order_line_detail(open_shop(spark, data_dir))


def customer_purchase_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to their orders, order lines and apps, including customers with no purchases."""
    return reports.join_customers_to_purchases(open_shop(spark, data_dir))


def product_purchase_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join products to their orders and customers, including products with no sales."""
    return reports.join_products_to_purchases(open_shop(spark, data_dir))


def namesake_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple customers, which the reports merge into one entry."""
    return reports.find_shared_customer_names(open_shop(spark, data_dir))


def register_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five standard reports as SQL views and return summary counts for each."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.current().version:
        reporting.register_live_views(warehouse)
    else:
        reporting.register_views(spark, open_shop(spark, data_dir))
    return reporting.describe_views(spark).drop("filled_sum")


def export_customer_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one JSON document per customer and read them back. The output directory must not already exist."""
    export_dir = output_dir or f"{create_scratch_folder(spark)}/documents"
    write_documents(
        documents.customer_documents(open_shop(spark, data_dir)), export_dir
    )
    return read_documents(spark, export_dir)


def customer_document_parts(
    spark: SparkSession, data_dir: str, orders_per_part: int = 100
) -> DataFrame:
    """Split customer JSON documents into numbered parts, to support order histories too large for a single value."""
    return documents.build_customer_document_parts(
        open_shop(spark, data_dir), orders_per_part
    )


def buyer_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize and return the word index, an inverted index from buyer name tokens to products."""
    return reporting.refresh_reports(
        _open_warehouse(spark, data_dir, output_dir), WORD_INDEX
    ).read(WORD_INDEX)


def search_buyers_any(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    words: Sequence[str] = EXAMPLE_WORDS,
) -> DataFrame:
    """Search the stored word index for products whose buyer names contain any of ``words``."""
    snapshot = reporting.ensure_report(
        _open_warehouse(spark, data_dir, output_dir), WORD_INDEX
    )
    return search.search_buyers(
        snapshot.read(WORD_INDEX), snapshot.read(PRODUCTS), words
    )


def search_buyers_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    words: Sequence[str] = EXAMPLE_WORDS,
) -> DataFrame:
    """Search the stored word index for products whose buyer names contain all of ``words``."""
    snapshot = reporting.ensure_report(
        _open_warehouse(spark, data_dir, output_dir), WORD_INDEX
    )
    matches = search.search_buyers(
        snapshot.read(WORD_INDEX), snapshot.read(PRODUCTS), words, match_all=True
    )
    return matches.drop("matched_words")


def find_products_by_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = EXAMPLE_NAME,
) -> DataFrame:
    """Find products by exact name, using a stored copy of the catalog sorted by name."""
    return search.find_products(
        _read_catalog_by_name(spark, data_dir, output_dir), name
    )


def find_products_by_prefix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = EXAMPLE_PREFIX,
) -> DataFrame:
    """Find products by name prefix, using a stored copy of the catalog sorted by name."""
    return search.find_products(
        _read_catalog_by_name(spark, data_dir, output_dir), prefix, prefix=True
    )


def _read_catalog_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir).adopt(data_dir, PRODUCTS)
    return reporting.ensure_report(warehouse, PRODUCTS_BY_NAME).read(PRODUCTS_BY_NAME)
