"""Find all text pairs within a maximum edit distance, without an all-pairs comparison inside each block.

If a text is split into ``edits + 1`` segments, at least one segment is unaffected by the edits and appears in the other
text at nearly the same offset (the pigeonhole filter of Li et al., "Pass-Join", 2011). Texts therefore only need to be
compared within *buckets* keyed by a shared segment. If a bucket is still oversized, e.g. due to a common first name,
that segment is removed and the remainder is split again, until one side of every bucket is small. No match is missed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.skew import join_summary
from tillwright.sources.scratch import materialize

# Stop splitting a bucket once its smaller side has at most this many rows, which keeps the comparison count linear.
BUCKET_LIMIT = 32


def find_similar_text_pairs(
    texts_df: DataFrame, edits: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return one (block, text, other, edits) row per similar pair in a block, given distinct (block, text) rows."""
    # Each text is an anchor in the bucket for its own length, and a probe for each length up to ``edits`` shorter.
    rows = texts_df.withColumn(
        "surplus", F.expr(f"explode(sequence(-1, least({edits}, length(text))))")
    ).selectExpr(
        "block",
        "text",
        "text AS rest",
        "surplus < 0 AS is_anchor",
        "length(text) - greatest(surplus, 0) AS width",
        "xxhash64(block, length(text) - greatest(surplus, 0)) AS bucket",
    )
    ready_dfs = []
    while True:
        flagged_df = materialize(_flag_oversized_buckets(rows, edits, bucket_limit))
        ready_dfs.append(flagged_df.filter("NOT crowded"))
        if flagged_df.filter("crowded").isEmpty():
            break
        rows = _split_buckets(
            _strip_common_affixes(flagged_df.filter("crowded"), edits), edits
        )

    rows = reduce(DataFrame.union, ready_dfs)
    anchors_df = rows.filter("is_anchor").select("bucket", "block", "text")
    probes_df = rows.filter("NOT is_anchor").selectExpr(
        "bucket", "block", "text AS other"
    )
    return (
        anchors_df.join(probes_df, ["bucket", "block"])
        .filter(
            "length(text) < length(other) OR (length(text) = length(other) AND text < other)"
        )
        .select(
            "block",
            "text",
            "other",
            F.levenshtein("text", "other", edits).alias("edits"),
        )
        .filter("edits >= 0")
        .distinct()
    )


def _flag_oversized_buckets(
    rows: DataFrame, edits: int, bucket_limit: int
) -> DataFrame:
    """Drop buckets with no anchors or no probes, and flag those that need further splitting.

    A bucket whose remaining text is too short to split is compared as is: its texts differ only in that remainder.
    """
    bucket_sizes_df = rows.groupBy("bucket").agg(
        F.expr("least(count_if(is_anchor), count_if(NOT is_anchor)) AS smaller_side"),
    )
    return (
        join_summary(
            rows, bucket_sizes_df.filter("smaller_side > 0"), ["bucket"], "inner"
        )
        .withColumn(
            "crowded", F.expr(f"smaller_side > {bucket_limit} AND width > {edits}")
        )
        .drop("smaller_side")
    )


def _strip_common_affixes(rows: DataFrame, edits: int) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which neither affect edit distances nor distinguish its texts.

    The common prefix of a set of strings is the common prefix of its lexicographic minimum and maximum.
    """

    def build_prefix_length_sql(text_sql: str) -> str:
        char_matches_sql = f"zip_with(split(min({text_sql}), ''), split(max({text_sql}), ''), (a, b) -> a <=> b)"
        return (
            f"int(array_position(array_append({char_matches_sql}, false), false) - 1)"
        )

    max_strip_sql = f"least(min(length(rest)), min(width) - {edits + 1})"
    affix_lengths_df = rows.groupBy("bucket").agg(
        F.expr(f"least({build_prefix_length_sql('rest')}, {max_strip_sql}) AS front"),
        F.expr(
            f"least({build_prefix_length_sql('rest')} + {build_prefix_length_sql('reverse(rest)')}, {max_strip_sql}) AS cut"
        ),
    )
    return join_summary(rows, affix_lengths_df, ["bucket"]).withColumns(
        {
            "rest": F.expr("substr(rest, front + 1, length(rest) - cut)"),
            "width": F.expr("width - cut"),
        }
    )


def _split_buckets(rows: DataFrame, edits: int) -> DataFrame:
    """Explode each row into one new bucket per segment of ``rest`` that could be the unedited one.

    ``width`` is the length of the anchors' ``rest``. Edits before a segment shift its offset, so a probe tries several
    shifts. Only a few are needed: for some ``n``, segment ``n`` (zero-based) is unedited, with at most ``n`` edits
    before it and at most ``edits - n`` after it.
    """
    num_segments = edits + 1
    length_diff_sql = "(length(rest) - width)"
    shifts_sql = f"sequence(greatest(-piece, {length_diff_sql} - {edits} + piece), least(piece, {length_diff_sql} + {edits} - piece))"
    return (
        rows.withColumn("piece", F.explode(F.expr(f"sequence(0, {edits})")))
        .withColumn(
            "shift", F.explode(F.expr(f"IF(is_anchor, array(0), {shifts_sql})"))
        )
        .withColumns(
            {
                "start": F.expr(f"int(piece * width DIV {num_segments}) + shift"),
                "size": F.expr(
                    f"int((piece + 1) * width DIV {num_segments} - piece * width DIV {num_segments})"
                ),
            }
        )
        .filter("start >= 0 AND start + size <= length(rest)")
        .selectExpr(
            "block",
            "text",
            "concat(left(rest, start), substr(rest, start + size + 1)) AS rest",
            "is_anchor",
            "width - size AS width",
            "xxhash64(bucket, piece, substr(rest, start + 1, size)) AS bucket",
        )
        .distinct()
    )
