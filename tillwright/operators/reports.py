"""Standard customer and product purchase reports over a shop's tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.text import full_name
from tillwright.operators.bundles import MOST_SLICES, join_to_parents
from tillwright.operators.buyer_lists import build_partial_lists, with_buyer_lists
from tillwright.operators.name_codes import CODED_NAME, NAME, NameEncoder
from tillwright.operators.skew import (
    Cuts,
    OrderedGroups,
    build_hot_key_predicate,
    join_summary,
    sample_for_hot_keys,
    sample_for_boundaries,
    get_shuffle_partitions,
    sum_preceding,
    estimate_task_count,
)
from tillwright.schemas import LINES, LONG, PRODUCTS
from tillwright.shop import Shop
from tillwright.sources.scratch import materialize
from tillwright.sources.sieve import KeySet


def get_purchases(shop: Shop) -> DataFrame:
    """Return (order_id, product_id, customer_id) for every line whose order has a customer ID, even an unknown one."""
    orders = shop.orders.filter("customer_id IS NOT NULL").select(
        "order_id", "customer_id"
    )
    return shop.lines.select("order_id", "product_id").join(orders, "order_id")


def get_named_purchases(shop: Shop) -> DataFrame:
    """Join purchases to customer names, keeping only known customers with both a first and a last name."""
    return get_purchases(shop).join(_get_named_customers(shop), "customer_id")


def _get_named_customers(shop: Shop) -> DataFrame:
    return shop.customers.select("customer_id", *NAME).filter(
        "last_name IS NOT NULL AND first_name IS NOT NULL"
    )


def _get_named_purchases_large(shop: Shop) -> DataFrame:
    """Return the same rows as ``get_named_purchases``, optimized for when lines outnumber orders.

    Names are joined to the orders first, so the lines are shuffled only once.
    """
    orders = shop.orders.select("order_id", "customer_id").join(
        _get_named_customers(shop), "customer_id"
    )
    return shop.lines.select("order_id", "product_id").join(orders, "order_id")


def compute_name_boundaries(shop: Shop, name: list[str]) -> Cuts | None:
    """Compute range partition boundaries for a shop's purchases, or return ``None`` for small inputs.

    ``name`` lists the columns to partition by: last and first name, or ``printed``. Partitioning by name spreads a
    best seller across all tasks and keeps the rows of an order adjacent, which greatly reduces shuffle size. A name
    that spans several ranges is split by product.
    """
    line_count = shop.lines.count()
    tasks = estimate_task_count(shop.lines.sparkSession, line_count)
    if tasks is None:
        return None
    sampled = get_purchases(
        shop.replace(
            {LINES: F.broadcast(sample_for_boundaries(shop.lines, line_count, tasks))}
        )
    )
    named_sample = (
        F.broadcast(sampled)
        .join(_get_named_customers(shop), "customer_id")
        .withColumn("printed", full_name())
    )
    boundaries = Cuts.of(materialize(named_sample), [*name, "product_id"], tasks)
    return boundaries if boundaries.points else None


def get_report_purchases(shop: Shop) -> DataFrame:
    """Return the buyer report's input: named purchases of known products, with the display name in ``printed``.

    Rows with the same product and name share a ``_slice``. Group by it too, to avoid another shuffle on large inputs.
    """
    boundaries = compute_name_boundaries(shop, ["printed"])
    if boundaries is None:
        purchases = join_summary(
            get_named_purchases(shop),
            shop.products.select("product_id"),
            ["product_id"],
            "left_semi",
        )
        return purchases.withColumns({"printed": full_name(), "_slice": F.lit(0)})
    lines = shop.lines.filter("product_id IS NOT NULL")
    unknown_products = KeySet(
        lines.select("product_id")
        .distinct()
        .join(shop.products, "product_id", "left_anti")
    )
    purchases = _get_named_purchases_large(
        shop.replace({LINES: unknown_products.drop(lines)})
    )
    return boundaries.deal(purchases.withColumn("printed", full_name()))


def product_ids(df: DataFrame) -> DataFrame:
    """Materialize the distinct non-null ``product_id`` values as a table of known size for ``filter_by_products``."""
    return materialize(
        df.select("product_id").filter("product_id IS NOT NULL").distinct()
    )


def filter_by_products(shop: Shop, ids: DataFrame) -> Shop:
    """Filter the catalog and the lines to the given ``product_ids``, ahead of any other join.

    The line filter is approximate, so lines of a few other products may remain. They never appear in a report, since
    those products are no longer in the catalog.
    """
    lines = KeySet(ids, is_stored=True).narrow(shop.lines)
    return shop.replace(
        {PRODUCTS: shop.products.join(ids, "product_id", "left_semi"), LINES: lines}
    )


def plan_buyer_groups(lines: DataFrame, customers: DataFrame) -> OrderedGroups:
    """Plan how each product's buyers are partitioned across tasks."""
    return OrderedGroups.of_join(
        sample_for_hot_keys(lines), ["product_id"], customers, NAME
    )


def product_customers(shop: Shop, shares_shuffles: bool = False) -> DataFrame:
    """Build the buyer report: every product with its buyers' distinct names, sorted by last and then first name.

    Buyers with the same name appear once. A product without named buyers has a null list. Lists are never truncated.

    Large inputs are shuffled in bundles. Set ``shares_shuffles`` if the same query also uses ``customer_products``:
    that report already shuffles the purchases as rows, and its shuffle output can be reused at no extra cost.
    """
    if tasks := _get_list_partition_count(shop):
        if (
            not shares_shuffles
            and (num_slices := _get_bundle_slice_count(shop)) <= MOST_SLICES
        ):
            return _build_report_from_bundles(shop, num_slices, tasks)
        lists = _build_buyer_lists_large(shop, tasks)
    else:
        purchases = get_named_purchases(shop).select("product_id", *NAME)
        lists = plan_buyer_groups(shop.lines, shop.customers).join_texts(
            purchases, _format_buyer_name, "customers", each_once=True
        )
    return shop.products.join(lists, "product_id", "left").select(
        "app", "product_id", "customers"
    )


def _get_bundle_slice_count(shop: Shop) -> int:
    """Estimate the slice count from the largest table.

    A task may hold a slice of any of these tables, and in a filtered shop the lines table isn't always the largest.
    """
    max_rows = max(
        table.count()
        for table in (shop.lines, shop.orders, shop.customers, shop.products)
    )
    return estimate_task_count(shop.lines.sparkSession, max_rows)


def _build_report_from_bundles(shop: Shop, num_slices: int, tasks: int) -> DataFrame:
    """Build the buyer report, shuffling orders, lines and purchases in bundles.

    Only the buyer lists of best sellers are shuffled, as partial lists.
    """
    encoder = NameEncoder(shop.customers)
    is_best_seller = _is_best_seller(shop)
    customers = encoder.encode(_get_named_customers(shop))
    orders = join_to_parents(
        shop.orders.select("order_id", "customer_id"),
        customers,
        "customer_id",
        num_slices,
    )
    lines = shop.lines.select("order_id", "product_id").filter("product_id IS NOT NULL")
    products = shop.products.select("app", "product_id")

    def select_purchases(condition: Column) -> DataFrame:
        return join_to_parents(lines.filter(condition), orders, "order_id", num_slices)

    boundaries = compute_name_boundaries(
        shop.replace({LINES: lines.filter(is_best_seller)}), NAME
    )
    if boundaries is None:
        return with_buyer_lists(
            products, select_purchases(F.lit(True)), encoder, num_slices
        )
    buyers = boundaries.assign(
        _deduplicate_display_names(encoder.decode(select_purchases(is_best_seller)))
    ).drop(*NAME)
    hot_key_lists = _merge_partial_lists(
        build_partial_lists(buyers, encoder, boundaries.slices), tasks
    )
    regular_rows = with_buyer_lists(
        products.filter(~is_best_seller),
        select_purchases(~is_best_seller),
        encoder,
        num_slices,
    )
    return regular_rows.unionByName(
        products.filter(is_best_seller).join(hot_key_lists, "product_id", "left")
    )


def _get_list_partition_count(shop: Shop) -> int | None:
    """Return the partition count for a shop's purchases, or ``None`` for small inputs.

    The count is at least the initial number of shuffle partitions. With fewer, a join would reshuffle the rows instead
    of reusing their partitioning.
    """
    spark = shop.lines.sparkSession
    tasks = estimate_task_count(spark, shop.lines.count())
    return tasks and max(tasks, get_shuffle_partitions(spark))


def _is_best_seller(shop: Shop) -> Column:
    """Build a predicate for products with too many lines for one task. It matches a bounded number of products."""
    is_hot = build_hot_key_predicate(
        sample_for_hot_keys(shop.lines), [F.col("product_id").try_cast(LONG)]
    )
    return F.lit(False) if is_hot is None else is_hot


def _encode_purchases(shop: Shop, encoder: NameEncoder) -> DataFrame:
    """Return the product ID and encoded name of each purchase by a known customer.

    Names are joined to the orders first, so the lines are shuffled only once.
    """
    customers = encoder.encode(shop.customers.select("customer_id", *NAME))
    orders = shop.orders.select("order_id", "customer_id").join(
        customers, "customer_id"
    )
    return (
        shop.lines.filter("product_id IS NOT NULL")
        .join(orders, "order_id")
        .select("product_id", *CODED_NAME)
    )


def _build_buyer_lists_large(shop: Shop, tasks: int) -> DataFrame:
    """Build buyer lists, decoding names after the shuffle by product. Only best sellers need an extra stage."""
    encoder = NameEncoder(shop.customers)
    is_best_seller = _is_best_seller(shop)
    purchases = _encode_purchases(shop, encoder)

    def build_full_lists(encoded: DataFrame) -> DataFrame:
        buyers = encoder.decode(encoded.repartition(tasks, "product_id")).drop(
            *CODED_NAME
        )
        return OrderedGroups(["product_id"], NAME).join_texts(
            buyers, _format_buyer_name, "customers", each_once=True
        )

    boundaries = compute_name_boundaries(
        shop.replace({LINES: shop.lines.filter(is_best_seller)}), NAME
    )
    hot_key_rows = purchases.filter(is_best_seller)
    hot_key_lists = (
        _build_lists_by_name_range(hot_key_rows, encoder, boundaries, tasks)
        if boundaries
        else build_full_lists(hot_key_rows)
    )
    return build_full_lists(purchases.filter(~is_best_seller)).union(hot_key_lists)


def _build_lists_by_name_range(
    encoded: DataFrame, encoder: NameEncoder, boundaries: Cuts, tasks: int
) -> DataFrame:
    """Build partial lists per name range and merge them, so only concatenated strings are shuffled by product."""
    buyers = encoder.decode(
        boundaries.deal(_deduplicate_display_names(encoder.decode(encoded))).drop(*NAME)
    )
    partial_list = F.array_join(
        F.transform(F.sort_array(F.collect_set(F.struct(*NAME))), _format_buyer_name),
        ",",
    )
    return _merge_partial_lists(
        buyers.groupBy("_slice", "product_id").agg(partial_list.alias("piece")), tasks
    )


def _deduplicate_display_names(bought: DataFrame) -> DataFrame:
    """For each product, keep only the first in sort order of the names that share a display name.

    Two different names can only collide if each has a space within its first or last name.
    """
    has_space = F.concat(*NAME).contains(" ")
    min_name = F.min(F.struct(*NAME, *CODED_NAME)).alias("first")
    deduplicated = (
        bought.filter(has_space).groupBy("product_id", full_name()).agg(min_name)
    )
    return bought.filter(~has_space).unionByName(
        deduplicated.select("product_id", "first.*")
    )


def _merge_partial_lists(partial_lists: DataFrame, tasks: int) -> DataFrame:
    sorted_parts = F.sort_array(F.collect_list(F.struct("_slice", "piece")))
    merged_list = F.array_join(sorted_parts["piece"], ",").alias("customers")
    return (
        partial_lists.repartition(tasks, "product_id")
        .groupBy("product_id")
        .agg(merged_list)
    )


def _format_buyer_name(buyer: Column) -> Column:
    return full_name(buyer["first_name"], buyer["last_name"])


def get_product_customers_for(shop: Shop, selected_products: DataFrame) -> DataFrame:
    """Build the buyer report for only the ``product_id`` values in ``selected_products``."""
    filtered_shop = filter_by_products(shop, product_ids(selected_products))
    # Materialize the lines so that Spark can broadcast them if they are small, avoiding a shuffle of the orders.
    return product_customers(
        filtered_shop.replace(
            {LINES: materialize(filtered_shop.lines.select(*LINES.key))}
        )
    )


def paginate_product_customers(shop: Shop, names_per_page: int = 1000) -> DataFrame:
    """Paginate buyer lists as (product_id, page, customers). Joining the pages with commas gives the full list.

    This avoids Spark's 2 GB limit on a single value, and no task ever holds more than one page.
    """
    names = (
        get_report_purchases(shop)
        .groupBy("_slice", "product_id", "printed")
        .agg(F.min(F.struct(*NAME)).alias("place"))
        .select("product_id", "printed", "place.*")
    )
    return (
        plan_buyer_groups(shop.lines, shop.customers)
        .scan(names, before=sum_preceding(F.lit(1)))
        .groupBy("product_id", F.expr(f"1 + before DIV {names_per_page}").alias("page"))
        .agg(
            F.expr("listagg(printed, ',') WITHIN GROUP (ORDER BY before)").alias(
                "customers"
            )
        )
    )


def product_buyer_names(shop: Shop) -> DataFrame:
    """Build the buyer report with one row per product and name, which supports any number of buyers per product."""
    return (
        get_report_purchases(shop)
        .groupBy("_slice", "product_id", *NAME)
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count("*").alias("order_count"),
        )
        .drop("_slice")
    )


def customer_products(shop: Shop) -> DataFrame:
    """Return every customer name with its sorted, distinct purchased apps, ordered by name.

    Customers with the same name share a row.
    """
    groups = OrderedGroups.of_join(
        _sample_buyer_names(shop), NAME, shop.products, ["app"]
    )
    if tasks := _get_list_partition_count(shop):
        return _build_app_lists_large(shop, groups, tasks).orderBy(*NAME)
    # Add a row with a null app for each customer to retain names with no purchases.
    rows = _get_apps_by_name(shop).unionByName(
        shop.customers.select(*NAME), allowMissingColumns=True
    )
    return groups.join_texts(rows, _get_app, "apps").orderBy(*NAME)


def _build_app_lists_large(shop: Shop, groups: OrderedGroups, tasks: int) -> DataFrame:
    """Build app lists using the buyer report's partitioning, so a query over both reports shuffles purchases once."""
    encoder = NameEncoder(shop.customers)
    is_best_seller = _is_best_seller(shop)
    purchases = _join_products(
        _encode_purchases(shop, encoder), shop, is_best_seller, tasks
    ).select(*CODED_NAME, "app")
    rows = purchases.unionByName(
        encoder.encode(shop.customers.select(*NAME)), allowMissingColumns=True
    )

    def build_full_lists(encoded: DataFrame) -> DataFrame:
        lists = OrderedGroups(CODED_NAME, ["app"]).join_texts(
            encoded, _get_app, "apps", tasks=tasks
        )
        return encoder.decode(lists).select(*NAME, "apps")

    if groups.is_hot is None:
        return build_full_lists(rows)
    decoded = encoder.decode(rows)
    hot_key_lists = groups.join_texts(
        decoded.filter(groups.is_hot).drop(*CODED_NAME), _get_app, "apps"
    )
    return build_full_lists(decoded.filter(~groups.is_hot).drop(*NAME)).union(
        hot_key_lists
    )


def _join_products(
    purchases: DataFrame, shop: Shop, is_best_seller: Column, tasks: int | None = None
) -> DataFrame:
    """Join purchases to the catalog, using a broadcast join for best sellers to avoid shuffling their rows.

    If ``tasks`` is given, the remaining rows are repartitioned by product into that many partitions.
    """
    hot_key_rows = purchases.filter(is_best_seller).join(
        F.broadcast(shop.products.filter(is_best_seller)), "product_id"
    )
    regular_rows = purchases.filter(~is_best_seller)
    return (
        (regular_rows.repartition(tasks, "product_id") if tasks else regular_rows)
        .join(shop.products, "product_id")
        .union(hot_key_rows)
    )


def _get_app(bought: Column) -> Column:
    return bought["app"]


def customer_products_ignore_case(shop: Shop) -> DataFrame:
    """Build a case-insensitive ``customer_products``, showing each name and app in the spelling that sorts first."""
    keys = ["last_key", "first_key"]
    name_keys = [
        F.lower("last_name").alias("last_key"),
        F.lower("first_name").alias("first_key"),
    ]
    app_key = F.lower("app").alias("app_key")

    sampled = _sample_buyer_names(shop).select(*name_keys)
    groups = OrderedGroups.of_join(
        sampled, keys, shop.products.select(app_key), ["app_key"]
    )
    app_variants = (
        get_purchases(shop)
        .join(shop.customers.select("customer_id", *name_keys), "customer_id")
        .join(shop.products.select("product_id", "app", app_key), "product_id")
        .select(*keys, "app_key", "app")
    )
    tasks = estimate_task_count(shop.lines.sparkSession, shop.lines.count())
    lists = groups.join_texts(
        app_variants,
        lambda bought: bought["app"],
        "apps",
        weed=_deduplicate_ignore_case,
        tasks=tasks,
    )
    names = shop.customers.groupBy(F.struct(*name_keys).alias("name")).agg(
        *(F.min(column).alias(column) for column in NAME),
        F.count("*").alias("customer_count"),
    )
    return names.join(
        lists.select(F.struct(*keys).alias("name"), "apps"), "name", "left"
    ).drop("name")


def _deduplicate_ignore_case(texts: Column) -> Column:
    """Remove consecutive case-insensitive duplicates from a sorted array of strings."""
    return F.filter(
        texts,
        lambda text, index: ~F.lower(text).eqNullSafe(F.lower(F.get(texts, index - 1))),
    )


def _sample_buyer_names(shop: Shop) -> DataFrame:
    """Sample buyer names from orders. A name that is a hot key in lines also has many orders, so lines aren't read."""
    return (
        sample_for_hot_keys(shop.orders)
        .select("customer_id")
        .join(shop.customers, "customer_id")
    )


def _get_apps_by_name(shop: Shop) -> DataFrame:
    return (
        get_purchases(shop)
        .join(shop.customers, "customer_id")
        .join(shop.products, "product_id")
        .select(*NAME, "app")
    )


def customer_directory(shop: Shop) -> DataFrame:
    """Return contact details, including city and state, for customers with a known zip code."""
    return shop.customers.join(shop.zips, "zip").select(
        *NAME, "email", "address", "city", "state", "zip"
    )


def order_line_detail(shop: Shop) -> DataFrame:
    """Return one row per line with a known order, customer and product. ``total_price`` is the order total."""
    purchases = shop.orders.join(shop.customers, "customer_id").join(
        shop.lines.drop("total_price"), "order_id"
    )
    if _get_list_partition_count(shop):
        detail = _join_products(purchases, shop, _is_best_seller(shop))
    else:
        detail = purchases.join(shop.products, "product_id")
    return detail.select(
        "customer_id",
        "first_name",
        "last_name",
        "order_id",
        "total_price",
        "quantity",
        "app",
    )


def join_customers_to_purchases(shop: Shop) -> DataFrame:
    """Left join customers to their orders, lines and products."""
    orders = shop.orders.select("customer_id", "order_id")
    items = shop.lines.join(shop.products, "product_id", "left").select(
        "order_id", "product_id", "quantity", "app"
    )
    order_items = _left_join_children(
        orders.join(shop.customers, "customer_id", "left_semi"), items, "order_id"
    )
    unmatched_customers = _find_parents_without_children(
        shop.customers.select("customer_id"), orders, "customer_id"
    )
    combined = order_items.unionByName(unmatched_customers, allowMissingColumns=True)
    return combined.select("customer_id", "order_id", "product_id", "quantity", "app")


def join_products_to_purchases(shop: Shop) -> DataFrame:
    """Left join products to their lines, orders and customers."""
    products = shop.products.select("product_id", "app")
    buyers = shop.orders.join(shop.customers, "customer_id")
    return (
        _left_join_children(
            products, shop.lines.select("product_id", "order_id"), "product_id"
        )
        .join(buyers, "order_id", "left")
        .select(
            "product_id", "app", "order_id", "customer_id", "first_name", "last_name"
        )
    )


def _left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join as an inner join plus unmatched parents, since Spark can't split a left join's skewed right side."""
    return parents.join(children, key).unionByName(
        _find_parents_without_children(parents, children, key), allowMissingColumns=True
    )


def _find_parents_without_children(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    return parents.join(children.select(key).distinct(), key, "left_anti")


def find_shared_customer_names(shop: Shop) -> DataFrame:
    """Find names shared by multiple customers, and count the products for which the buyer report merges them."""
    customers = shop.customers.select(F.struct(*NAME).alias("name"), "customer_id")
    purchases = get_purchases(shop).select("customer_id", "product_id").distinct()
    buyers = purchases.select("customer_id", F.lit(True).alias("is_buyer")).distinct()
    names = (
        customers.join(buyers, "customer_id", "left")
        .groupBy("name")
        .agg(
            F.count("*").alias("customer_count"),
            F.min("customer_id").alias("first_customer_id"),
            F.count("is_buyer").alias("buyer_count"),
        )
        .filter("customer_count > 1")
    )
    shared_product_counts = (
        purchases.join(customers, "customer_id")
        .groupBy("name", "product_id")
        .count()
        .filter("count > 1")
        .groupBy("name")
        .agg(F.count("*").alias("shared_product_count"))
    )
    return (
        names.join(shared_product_counts, "name", "left")
        .select(
            "name.*",
            "customer_count",
            "first_customer_id",
            "buyer_count",
            "shared_product_count",
        )
        .fillna(0, "shared_product_count")
    )
