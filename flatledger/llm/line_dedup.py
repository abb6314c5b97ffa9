"""Remove near-duplicate lines using an exact set-similarity join (Xiao et al., WWW 2008).

Each line is represented as the set of its 64-bit word hashes. With words sorted by ascending frequency, two
similar lines must share one of their first few words (prefix filter), be of similar size (length filter), and
have enough words left after the first shared one (positional filter). A parity bitmap of the words
(Sandes et al., 2020) prunes nearly all false positives, and the remaining candidates are verified.
The filters have no false negatives. Only built-in Spark functions are used.

One match is enough to remove a line, which keeps large clusters of similar lines cheap: each line is
compared with a few likely matches before the full search, and exact duplicates are searched only once.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    inline_outer,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flatledger.llm.frames import (
    unique_column_name,
    let,
    row_key,
    stored,
    text_or_empty,
    join_on_row_key,
)
from flatledger.operators.keyed import broadcast_if_small, null_safe_join
from flatledger.runtime import estimate_size_bytes

# Scale the number of frequency counters with the corpus's storage size to keep the load per counter constant.
_BYTES_PER_COUNTER = 8192
_MIN_COUNTERS, _MAX_COUNTERS = 1 << 14, 1 << 21

# A word is frequent once its counter reaches this value; its posting list may hold a large cluster of similar lines.
_FREQUENT_COUNT = 1024

# Sets above this size saturate 64 parity bits, so they get a second bitmap for half of their words.
_SMALL_SET_SIZE = 64

# A posting's `shape` packs, from high bits to low: set size, token position and the `open` flag.
_SIZE_SHIFT = 12
_MAX_POSITION = (1 << _SIZE_SHIFT - 1) - 1

_MIN_LIKELY_DUPLICATES = 32
_ANCHORS_PER_POSTING_LIST = 16
_COUNTERS_PER_CHUNK = 4096
_RARE_WHITESPACE = "\t\v\f\r"
_HAS_WORD = r"[^\x20\x09-\x0D]"
_SIGNATURE_COLUMNS = ["size", "bits", "half_bits"]
_SIZE_COLUMNS = ("a.size", "b.size")
_HAMMING_DISTANCE_SQL = "bit_count({0}) + bit_count(a.bits ^ b.bits ^ {0})".format(
    "coalesce(a.half_bits ^ b.half_bits, 0L)"
)


def find_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int | None = None
) -> DataFrame:
    """Find every line whose Jaccard similarity to an earlier line, removed or not, is at least `threshold`.

    Lines are split on newlines and words on ASCII whitespace. Matching is case-sensitive, and blank lines
    never match. `line` identifies the duplicate and `earlier` one of its matches. Both are structs of a
    row `key` and a zero-based `line_no`, which also define the line order.

    Word frequencies are counted across the corpus in `counters` hash buckets. The default scales with corpus
    size, up to an 8 MB table. Bucket collisions can slow the search but never change its result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_jaccard = Fraction(str(threshold))
    counters = counters or min(
        max(estimate_size_bytes(docs) // _BYTES_PER_COUNTER, _MIN_COUNTERS),
        _MAX_COUNTERS,
    )
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    lines = stored(
        _build_line_sketches(texts, max(counters - 1, 1).bit_length(), min_jaccard)
    )

    # Edits introduce rare words, which sort first, so similar lines tend to share the last tokens of their prefix.
    blocking_key = expr("xxhash64(element_at(prefix, -1), try_element_at(prefix, -2))")
    keyed_lines = lines.withColumn("family", blocking_key).drop("prefix")
    block_pairs = stored(
        _join_first_occurrence(keyed_lines, "family", "eldest").drop("family")
    )
    variants = block_pairs.where(~_is_exact_duplicate_of("eldest"))
    digest_dups = _join_first_occurrence(
        variants.drop("eldest"), "digest", "twin"
    ).where(_is_exact_duplicate_of("twin"))
    digest_dups = stored(digest_dups.selectExpr("id", "line", "twin.line AS earlier"))
    exact_dups = digest_dups.union(
        block_pairs.where(_is_exact_duplicate_of("eldest")).select(
            "id", "line", "eldest.line"
        )
    )

    likely_dups = variants.join(digest_dups, "id", "left_anti").selectExpr(
        "struct(*) AS a", "eldest AS b"
    )
    likely_dups = stored(
        likely_dups.where(_candidate_filter_sql(min_jaccard)).selectExpr(
            "a.id", "b.id AS relative"
        )
    )
    fast_path_dups = _verify_candidates(
        likely_dups.union(
            _find_nearest_anchors(lines, likely_dups, exact_dups, min_jaccard)
        ),
        lines,
        texts,
        min_jaccard,
    )
    search_lines = _with_membership_flags(
        lines, is_copy=exact_dups, follows=fast_path_dups
    ).where("NOT is_copy")
    search_lines = search_lines.withColumn("open", ~col("follows"))
    remaining_dups = _verify_candidates(
        _find_candidate_pairs(search_lines, min_jaccard), lines, texts, min_jaccard
    ).join(fast_path_dups, "id", "left_anti")
    # Exclude self-matches caused by duplicate input rows.
    return (
        exact_dups.where("line != earlier")
        .union(fast_path_dups)
        .union(remaining_dups)
        .drop("id")
    )


def remove_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int | None = None
) -> DataFrame:
    """Remove duplicate lines from `text` and record them in `removed_lines`, keeping every row.

    Each entry holds the removed `line_no` and the `earlier_doc_id` and `earlier_line_no` of a match.
    Texts without duplicates, including nulls, are unchanged. Rows with the same id and text count as one document.
    """
    return _strip_duplicate_lines(docs, threshold, counters, "removed_lines")


def drop_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, counters: int | None = None
) -> DataFrame:
    """Remove duplicate lines and drop documents that become blank as a result, preserving the input columns."""
    removed_col = unique_column_name(docs, "_removed")
    cleaned = _strip_duplicate_lines(docs, threshold, counters, removed_col)
    return cleaned.where(
        (F.size(removed_col) == 0) | col("text").rlike(_HAS_WORD)
    ).drop(removed_col)


def _strip_duplicate_lines(
    docs: DataFrame, threshold: float, counters: int, removed_col: str
) -> DataFrame:
    removal_sql = "struct(line.line_no, earlier.key.doc_id AS earlier_doc_id, earlier.line_no AS earlier_line_no)"
    by_row = find_duplicate_lines(docs, threshold, counters).groupBy(
        col("line.key").alias("key")
    )
    annotated = join_on_row_key(
        docs,
        by_row.agg(expr(f"sort_array(collect_set({removal_sql}))").alias(removed_col)),
    )

    def rebuild_text(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), col(removed_col)["line_no"]
        )
        return concat_ws("\n", transform(line_numbers, lambda line_no: lines[line_no]))

    text = when(col(removed_col).isNull(), col("text")).otherwise(
        let(split("text", "\n"), rebuild_text)
    )
    return annotated.withColumns(
        {"text": text, removed_col: coalesce(removed_col, array())}
    )


def _normalise_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace other than newlines with spaces. The slow regex runs only on texts that need it."""
    has_rare_whitespace = reduce(or_, map(text.contains, _RARE_WHITESPACE))
    return when(
        has_rare_whitespace, regexp_replace(text, f"[{_RARE_WHITESPACE}]", " ")
    ).otherwise(text)


def _word_hashes(normalised_line: Column) -> Column:
    """Return the hashes of a line's distinct words, in order of first occurrence."""
    hashes = transform(split(normalised_line, " "), lambda word: xxhash64(word))
    return array_except(hashes, array(xxhash64(lit(""))))


def _counter_index_sql(word_hash: str, counter_bits: int) -> str:
    return f"shiftrightunsigned({word_hash}, {64 - counter_bits})"


def _build_token_ranks(lines: DataFrame, counter_bits: int) -> DataFrame:
    """Return a single row with a lookup array from counter index to the high bits of its words' tokens.

    The high bits hold the counter's rank by ascending frequency. The sign bit is set unless the counter is frequent.
    """
    counter = expr(f"{_counter_index_sql('xxhash64(word)', counter_bits)} AS id")
    counts = (
        lines.select(explode_outer(split("text", " ")).alias("word"))
        .groupBy(counter)
        .count()
    )
    # This unpartitioned window holds only one row per counter.
    rank_sql = "row_number() OVER (ORDER BY count, id) - 1"
    high_bits_sql = f"shiftleft({rank_sql}, {31 - counter_bits}) + IF(count >= {_FREQUENT_COUNT}, 0, {-(2**31)}) AS stem"
    ranks = (
        lines.sparkSession.range(1 << counter_bits)
        .join(counts, "id", "left")
        .selectExpr("id", high_bits_sql)
    )
    chunks = ranks.groupBy(expr(f"id div {_COUNTERS_PER_CHUNK} AS chunk"))
    sorted_chunks = chunks.agg(
        expr("sort_array(collect_list(struct(id, stem))).stem AS stems")
    )
    return sorted_chunks.selectExpr(
        "flatten(sort_array(collect_list(struct(chunk, stems))).stems)"
    )


def _build_line_sketches(
    texts: DataFrame, counter_bits: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute an `id`, word `digest`, set `size`, parity bitmaps and token `prefix` for each non-blank line.

    Tokens are 32-bit values that sort rare words first. Words with colliding tokens are still counted
    separately, so the filters remain correct.
    """
    lines = texts.select(
        "key",
        posexplode_outer(split(_normalise_whitespace(col("text")), "\n")).alias(
            "line_no", "text"
        ),
    )
    # The nondeterministic id keeps the hashes in their own codegen projection, so they are computed only once.
    word_sets = lines.withColumns(
        {"id": monotonically_increasing_id(), "hashes": _word_hashes(col("text"))}
    )
    # Reference the lookup array only once so it is read in place. Otherwise Spark would copy it into every row.
    token_sql = f"coalesce(stems[{_counter_index_sql('hash', counter_bits)}], 0) | int(hash & {(1 << 31 - counter_bits) - 1}L)"
    tokens_sql = f"sort_array(transform(hashes, hash -> {token_sql}))"
    parity_template = "aggregate(tokens, 0L, (bits, token) -> {})"
    flip_bit_sql = "bits ^ shiftleft(1L, token)"
    half_parity_sql = parity_template.format(
        f"IF(token & 64 = 0, bits, {flip_bit_sql})"
    )
    return (
        word_sets.where("size(hashes) > 0")
        .withColumn("stems", _build_token_ranks(lines, counter_bits).scalar())
        .selectExpr(
            "id",
            "struct(key, line_no) AS line",
            "xxhash64(hashes) AS digest",
            f"{tokens_sql} AS tokens",
        )
        .selectExpr(
            "id",
            "line",
            "digest",
            "size(tokens) AS size",
            f"{parity_template.format(flip_bit_sql)} AS bits",
            f"IF(size(tokens) > {_SMALL_SET_SIZE}, {half_parity_sql}, NULL) AS half_bits",
            f"slice(tokens, 1, {_prefix_length('size(tokens)', min_jaccard)}) AS prefix",
        )
    )


def _with_membership_flags(lines: DataFrame, **subsets: DataFrame) -> DataFrame:
    """Add a boolean column per named subset, indicating whether it contains the line's id.

    Ids come in consecutive runs, so they are packed into 64-bit bitmaps. This lets much larger subsets
    be broadcast, which avoids shuffling the lines.
    """
    members = reduce(
        DataFrame.union,
        (ids.select("id", lit(name).alias("subset")) for name, ids in subsets.items()),
    )
    block = expr("shiftright(id, 6)")
    bit = "shiftleft(1L, int(id & 63L))"
    bitmaps = [
        expr(f"bit_or(IF(subset = '{name}', {bit}, 0L)) AS {name}") for name in subsets
    ]
    blocks = stored(members.groupBy(block.alias("block")).agg(*bitmaps))
    joined = lines.withColumn("block", block).join(
        broadcast_if_small(blocks), "block", "left"
    )
    return joined.withColumns(
        {name: expr(f"coalesce({name}, 0L) & {bit} != 0") for name in subsets}
    ).drop("block")


def _join_first_occurrence(lines: DataFrame, key: str, name: str) -> DataFrame:
    """Join each line to the first line with the same `key` hash, as struct `name`. First occurrences are dropped."""
    first_line = F.min(struct("line", "id", "digest", *_SIGNATURE_COLUMNS)).alias(name)
    first_lines = (
        lines.groupBy(key).agg(first_line, count("*").alias("lines")).where("lines > 1")
    )
    # A derived join key gives each side its own shuffle, which AQE needs to split skewed partitions.
    lookup = first_lines.selectExpr(f"{key} ^ 1L AS partner", name)
    return lines.join(lookup, expr(f"{key} ^ 1L = partner AND id != {name}.id")).drop(
        "partner"
    )


def _is_exact_duplicate_of(other: str) -> Column:
    return expr(
        " AND ".join(f"{name} = {other}.{name}" for name in ("digest", "size", "bits"))
    )


def _prefix_length(size: str, share: Fraction) -> str:
    """Return SQL for the prefix length that overlaps every subset holding at least `share` of a set's tokens."""
    return f"int({size} * {share.denominator - share.numerator}L div {share.denominator}) + 1"


def _meets_threshold_sql(
    overlap: str, min_jaccard: Fraction, sizes: Sequence[str] = _SIZE_COLUMNS
) -> str:
    """Return an integer-only SQL predicate for whether sets `a` and `b` with this `overlap` reach `min_jaccard`."""
    return f"{overlap} * {min_jaccard.numerator + min_jaccard.denominator}L >= ({' + '.join(sizes)}) * {min_jaccard.numerator}L"


def _candidate_filter_sql(
    min_jaccard: Fraction, sizes: Sequence[str] = _SIZE_COLUMNS
) -> str:
    """Return SQL for the bitmap and length filters. Each differing bit implies a word found in only one set."""
    bounds = [
        f"shiftright({' + '.join(sizes)} - ({_HAMMING_DISTANCE_SQL}), 1)",
        f"least({', '.join(sizes)})",
    ]
    return " AND ".join(
        _meets_threshold_sql(bound, min_jaccard, sizes) for bound in bounds
    )


def _find_nearest_anchors(
    lines: DataFrame,
    likely_dups: DataFrame,
    exact_dups: DataFrame,
    min_jaccard: Fraction,
) -> DataFrame:
    """Return id pairs of each line and its nearest earlier anchor, in posting lists with many likely duplicates.

    An anchor (the `elder` column) is the first line with the list's token at a given prefix position,
    so anchors are both early and diverse.
    """
    dup_tokens = lines.join(broadcast_if_small(likely_dups), "id").select(
        explode("prefix").alias("list")
    )
    hot_lists = stored(
        dup_tokens.groupBy("list").count().where(f"count > {_MIN_LIKELY_DUPLICATES}")
    )
    line_sql = f"struct(line, id, {', '.join(_SIGNATURE_COLUMNS)}) AS a"
    postings = lines.selectExpr(
        "id", line_sql, "posexplode_outer(prefix) AS (position, list)"
    )
    hot_postings = stored(
        postings.join(broadcast_if_small(hot_lists), "list", "left_semi").join(
            exact_dups, "id", "left_anti"
        )
    )
    anchors = hot_postings.groupBy(
        "list", expr(f"position % {_ANCHORS_PER_POSTING_LIST}")
    ).agg(F.min("a").alias("elder"))
    anchors_by_list = anchors.groupBy("list").agg(
        sort_array(collect_list("elder")).alias("elders")
    )
    # Encode distance and anchor index in one integer, so ties resolve to the earliest anchor.
    distance_sql = f"IF(b.line < a.line, ({_HAMMING_DISTANCE_SQL}) * {_ANCHORS_PER_POSTING_LIST} + place, NULL)"
    nearest_sql = f"get(elders, array_min(transform(elders, (b, place) -> {distance_sql})) % {_ANCHORS_PER_POSTING_LIST})"
    pairs = null_safe_join(hot_postings, anchors_by_list, ["list"]).selectExpr(
        "a", f"explode(array({nearest_sql})) AS b"
    )
    return pairs.where(_candidate_filter_sql(min_jaccard)).select("a.id", "b.id")


def _find_candidate_pairs(lines: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the id pairs that pass all filters and whose later line may be `open` (no earlier match found yet).

    The larger set `a` probes with its full prefix; the smaller set `b` is indexed by a shorter one. Each token has
    one posting list per power-of-two size band, and `b` is indexed in the bands that its token position allows.
    For frequent words, already matched lines probe a second list of only open lines, so they never join each other.
    """

    def build_postings(prefix_sql: str, bands_sql: str, lists_sql: str) -> DataFrame:
        postings = lines.selectExpr(
            "*", f"posexplode_outer({prefix_sql}) AS (position, token)"
        )
        postings = postings.withColumn("band", expr(bands_sql)).withColumn(
            "number", F.hash("token", "band")
        )
        # Postings are the largest shuffle, so pack size, position and flag into one field; capping the position
        # only weakens the filter. `doc_id`, which identifies the later line, is kept only for frequent words.
        shape_sql = f"shiftleft(bigint(size), {_SIZE_SHIFT}) + 2 * least(position, {_MAX_POSITION}) + int(open) AS shape"
        doc_id_sql = "IF(token >= 0, line.key.doc_id, 0) AS doc_id"
        return postings.selectExpr(
            "id", doc_id_sql, "bits", "half_bits", shape_sql, f"{lists_sql} AS list"
        )

    band_template = "int(log2({}))"
    max_size_sql = f"(size - position) * {min_jaccard.numerator + min_jaccard.denominator}L div {min_jaccard.numerator} - size"
    probes = build_postings(
        "prefix",
        band_template.format("size"),
        "IF(token >= 0 AND NOT open, ~number, number)",
    )
    index = build_postings(
        f"slice(prefix, 1, {_prefix_length('size', 2 * min_jaccard / (1 + min_jaccard))})",
        f"explode_outer(sequence({band_template.format('size')}, {band_template.format(max_size_sql)}))",
        "explode(IF(token >= 0 AND open, array(number, ~number), array(number)))",
    )
    sizes = [f"shiftright({side}.shape, {_SIZE_SHIFT})" for side in "ab"]
    positions = [f"(shiftright({side}.shape, 1) & {_MAX_POSITION})" for side in "ab"]
    remaining_tokens = [
        f"{size} - {position}" for size, position in zip(sizes, positions, strict=True)
    ]
    later_shape_sql = "IF(a.doc_id > b.doc_id, a.shape, IF(a.doc_id < b.doc_id, b.shape, a.shape | b.shape))"
    conditions = [
        "a.list = b.list",
        _candidate_filter_sql(min_jaccard, sizes),
        _meets_threshold_sql(
            f"least({', '.join(remaining_tokens)})", min_jaccard, sizes
        ),
        f"({' > '.join(sizes)} OR {' = '.join(sizes)} AND a.id > b.id)",
        f"{later_shape_sql} & 1 = 1",
    ]
    return (
        probes.alias("a")
        .join(index.alias("b"), expr(" AND ".join(conditions)))
        .select("a.id", "b.id")
    )


def _verify_candidates(
    candidates: DataFrame, lines: DataFrame, texts: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the later line of each pair that reaches `min_jaccard`. Text is extracted only for candidate lines."""
    pairs = stored(candidates.toDF("one", "other").distinct())
    paired_lines = _with_membership_flags(
        lines, paired=pairs.selectExpr("explode(array(one, other)) AS id")
    ).where("paired")
    lines_by_doc = stored(
        paired_lines.groupBy("line.key").agg(
            collect_list(struct("line.line_no", "id")).alias("wanted")
        )
    )

    def extract_lines(all_lines: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("text", all_lines[line["line_no"]])
        )

    candidate_texts = texts.join(broadcast_if_small(lines_by_doc), "key")
    candidate_texts = candidate_texts.select(
        "key", inline_outer(let(split("text", "\n"), extract_lines))
    )
    words = _word_hashes(_normalise_whitespace(text_or_empty()))
    word_sets = stored(candidate_texts).select(
        struct("key", "line_no").alias("line"), "id", words.alias("words")
    )
    word_sets = word_sets.withColumn("size", F.size("words"))
    return stored(
        pairs.join(word_sets.alias("a"), expr("one = a.id"))
        .join(word_sets.alias("b"), expr("other = b.id"))
        .where(
            f"a.line != b.line AND {_meets_threshold_sql('size(array_intersect(a.words, b.words))', min_jaccard)}"
        )
        .groupBy(
            expr("IF(a.line > b.line, one, other) AS id"),
            expr("greatest(a.line, b.line) AS line"),
        )
        .agg(expr("min(least(a.line, b.line)) AS earlier"))
    )
