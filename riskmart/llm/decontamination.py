"""Detect benchmark contamination in pure Spark SQL, even when numbers, names or units differ.

"Tom runs 5 km" and "Mary Ann runs twelve miles" share the template "<name> runs <number> <unit>".
Sliding windows (n-grams) of each template are hashed and joined. Aligned windows form an occurrence
of a benchmark item, which counts as a match if it fills the item's slots consistently. Every text
is also matched *verbatim*, as a template without slots, to catch copies whose casing makes names
indistinguishable from other words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    when,
    xxhash64,
    zip_with,
)

from riskmart.operators.joins import skew_join
from riskmart.operators.rows import union_all
from riskmart.runtime import materialize

# A token is a word, one kana or ideograph, a number with separators, or a percent or currency sign.
LETTER_PATTERN = r"[\p{L}\p{M}&&[^぀-鿿]]"
TOKEN_PATTERN = LETTER_PATTERN + r"++|[぀-鿿]|[0-9]++(?:[.,][0-9]++){0,8}|[%$€£¥₽]"

# Numbers spelled as a single word or a hyphenated pair.
ONES = "one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORDS = [
    "zero",
    *ONES,
    *TEENS,
    *TENS,
    *(f"{ten}-{one}" for ten in TENS for one in ONES),
]

# Units of length, mass, volume, time, money and proportion.
UNITS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters inch inches foot feet yard yards mile miles mph mg kg gram grams kilogram kilograms
    ton tons ounce ounces oz pound pounds lb lbs ml liter liters litre litres gallon gallons cup
    cups seconds minute minutes hour hours day days week weeks month months year years dollar
    dollars cent cents euro euros yen rouble roubles $ € £ ¥ ₽ percent % degree degrees
""".split()

# Common sentence-initial words that should not be treated as names when capitalised.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can did do does during each every find for
    from given he her his how i if in is it its of on one she since so suppose that the their then
    there these they this to was we what when where which while who why with you
""".split()

# Separators allowed within a multi-word name.
WORD_JOINERS = " '’-"

# Pronouns change along with names, so templates normalise them all to the first entry.
PRONOUNS = (
    "they them their theirs themselves he him his himself she her hers herself".split()
)

# Characters that delimit a sentence, line, table cell or quotation.
BOUNDARY_CHARS = r'.!?:;|\t\r\n"“”«»。！？：'

# Caps each broadcast table of benchmark window hashes at about 130 MB.
MAX_BROADCAST_WINDOWS = 2_000_000


def _build_template_token_pattern() -> str:
    """Extend ``TOKEN_PATTERN`` so a name (up to four words) or hyphenated number is one token."""
    capitalised = rf"\p{{Lu}}{LETTER_PATTERN}*+"
    separator = f"[{WORD_JOINERS}]"
    non_name_words = "|".join(SENTENCE_STARTERS + ONES + TEENS + TENS)
    name_pattern = (
        rf"(?={capitalised}{separator}\p{{Lu}})(?!(?i:{non_name_words}){separator})"
        rf"{capitalised}(?:{separator}{capitalised}){{1,3}}"
    )
    ones_after_tens = (
        rf"-(?i:(?<=\b(?:{'|'.join(TENS)})-)(?:{'|'.join(ONES)}))(?!{LETTER_PATTERN})"
    )
    return rf"{name_pattern}|{LETTER_PATTERN}++(?:{ones_after_tens})?+|{TOKEN_PATTERN}"


def _to_placeholder(token: Column, word: Column) -> Column:
    """Map a token to its template placeholder or literal; ``word`` is the lowercased token."""
    mapped_word = (
        when(word.isin(NUMBER_WORDS), "<number>")
        .when(word.isin(UNITS), "<unit>")
        .when(word.isin(PRONOUNS), PRONOUNS[0])
        .otherwise(word)
    )
    # Most tokens are literals, which need only one lookup and three comparisons.
    return (
        when(
            word.isin(NUMBER_WORDS + UNITS + PRONOUNS + SENTENCE_STARTERS), mapped_word
        )
        .when(word.between("0", ":"), "<number>")
        .when((token != word) & ~word.startswith(substring(token, 1, 1)), "<name>")
        .otherwise(word)
    )


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array())


def canonicalise(rows: DataFrame, key: str) -> DataFrame:
    """Convert each ``text`` to a ``template``, returned with ``key`` and the source ``words``.

    ``plain`` holds the words with multi-word tokens split apart. All three arrays are lowercase.
    """
    tokens = regexp_extract_all(
        coalesce("text", lit("")), lit(_build_template_token_pattern()), 0
    )
    # Lowercasing and splitting one joined string is much cheaper than doing it per token.
    joined_tokens = joined_words = col("listing")
    for separator in WORD_JOINERS:
        joined_words = replace(joined_words, lit(separator), lit("\n"))
    return (
        rows.select(key, tokens.alias("tokens"))
        .withColumn("listing", lower(array_join("tokens", "\n")))
        .select(
            key,
            "tokens",
            _split_lines(joined_words).alias("plain"),
            _split_lines(joined_tokens).alias("words"),
        )
        .withColumn("template", zip_with("tokens", "words", _to_placeholder))
        .drop("tokens")
    )


def _hash_windows(canonical: DataFrame, width: int, length_sql: str) -> DataFrame:
    """Compute each window's ``start``, ``length`` and ``hash`` in verbatim and template mode.

    ``length_sql`` yields one or more window lengths per text and mode, each at most ``width``.
    """
    variants = canonical.selectExpr(
        "*", "explode(array(true, false)) AS verbatim"
    ).withColumns(
        {name: F.expr(f"IF(verbatim, plain, {name})") for name in ("words", "template")}
    )
    starts_sql = (
        "IF(length BETWEEN 1 AND size(words), sequence(0, size(words) - length), NULL)"
    )
    window_tokens = (
        F.expr(f"IF({k} < length, template[start + {k}], NULL)") for k in range(width)
    )
    return (
        variants.selectExpr("* EXCEPT (plain)", f"{length_sql} AS length")
        .selectExpr("*", f"explode({starts_sql}) AS start")
        .withColumn("hash", xxhash64("verbatim", *window_tokens))
    )


def _build_benchmark_index(
    benchmark: DataFrame, width: int, min_literals: int
) -> DataFrame:
    """Deduplicate items and index their windows. ``seed`` marks windows with a literal token.

    Items with fewer than ``min_literals`` literal (non-placeholder) tokens are only indexed
    verbatim. An item shorter than ``width`` produces a single window of its own length.
    """
    items = benchmark.groupBy("text").agg(F.expr("min(item_id) AS item_id"))
    keyed_items = items.selectExpr(
        "struct(item_id AS id, xxhash64(text) AS digest) AS item", "text"
    )
    literal_count = F.expr("size(filter(template, token -> token NOT LIKE '<%'))")
    has_literal = "exists(item_template, token -> token NOT LIKE '<%')"
    canonical = canonicalise(keyed_items, "item").withColumn(
        "n_literals", literal_count
    )
    return (
        _hash_windows(canonical, width, f"least(size(words), {width})")
        .filter(f"verbatim OR n_literals >= {min_literals}")
        .selectExpr(
            "hash",
            "item",
            "verbatim",
            "size(words) AS item_length",
            "start AS item_start",
            f"slice(words, start + 1, {width}) AS item_words",
            f"slice(template, start + 1, {width}) AS item_template",
        )
        .withColumn("seed", F.expr(f"{min_literals} < 1 OR {has_literal}"))
    )


def _find_matching_windows(docs: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """Return document windows whose hash is in the index, dropping the rest before any shuffle.

    Hashes are broadcast in buckets of bounded size, and the corpus is scanned once per bucket.
    """
    hashes = index.select("hash").distinct()
    n_buckets = hashes.count() // MAX_BROADCAST_WINDOWS + 1
    lengths = index.selectExpr("collect_set(size(item_words))").first()[0] or [width]
    length_sql = (
        f"explode(array({', '.join(map(str, lengths))}))"
        if len(lengths) > 1
        else str(lengths[0])
    )
    windows = _hash_windows(canonicalise(docs, "doc_id"), width, length_sql)
    slice_exprs = [
        f"slice({name}, start + 1, length) AS {name}" for name in ("words", "template")
    ]

    def match_bucket(bucket: int) -> DataFrame:
        bucket_hashes = broadcast(hashes.filter(f"pmod(hash, {n_buckets}) = {bucket}"))
        matches = windows.join(bucket_hashes, "hash", "left_semi")
        return materialize(matches.selectExpr("hash", "doc_id", "start", *slice_exprs))

    return union_all(map(match_bucket, range(n_buckets)))


def _align_windows(docs: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """Join document windows to benchmark item windows on their hash.

    A placeholder-only window would match every position in a table of numbers, so it is only
    looked up at offsets implied by a seed match for the same item.
    """
    windows = _find_matching_windows(docs, index, width)
    seed_matches = skew_join(
        windows, index.filter("seed"), "hash", spread="doc_id, start"
    )
    if (non_seed_windows := index.filter("NOT seed")).isEmpty():
        return seed_matches
    shifts = seed_matches.filter("NOT verbatim").withColumn(
        "shift", F.expr("start - item_start")
    )
    alignments = materialize(shifts.select("doc_id", "item", "shift").distinct())
    non_seed_matches = (
        skew_join(alignments, non_seed_windows, "item", spread="doc_id, shift")
        .withColumn("start", F.expr("shift + item_start"))
        .join(windows, ["doc_id", "start", "hash"])
    )
    return seed_matches.unionByName(non_seed_matches.drop("shift"))


def _align_tokens(docs: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """Pair each item token in a matching window with the corresponding document token."""
    return (
        _align_windows(docs, index, width)
        .filter("template = item_template")
        .selectExpr("*", "posexplode(item_words) AS (k, original)")
        .selectExpr(
            "doc_id",
            "item",
            "verbatim",
            "item_length",
            "start - item_start AS shift",
            "item_start + k AS position",
            "item_template[k] LIKE '<%' AS is_slot",
            "item_template[k] = '<name>' AS is_name",
            "original",
            "words[k] AS found",
        )
    )


def _build_phrase_patterns(phrases: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Build a regex ``pattern`` matching each single-window item between two boundaries.

    Boundary characters are allowed between words only if the item itself has an internal boundary.
    """
    word_chars = r"\p{L}\p{M}0-9"
    gap = f"[^{word_chars}]*"
    inline_gap = f"[^{word_chars}{BOUNDARY_CHARS}]*"
    has_boundary = col("text").rlike(
        f"[{word_chars}]{inline_gap}[{BOUNDARY_CHARS}]{gap}[{word_chars}]"
    )
    pattern = concat(
        lit(rf"(?:^|[{BOUNDARY_CHARS}]){inline_gap}\Q"),
        F.expr("array_join(item_words, joint)"),
        lit(rf"\E{inline_gap}(?:[{BOUNDARY_CHARS}]|$)"),
    )
    return (
        phrases.join(
            benchmark.select("text").distinct(), F.expr("item.digest = xxhash64(text)")
        )
        .withColumn(
            "joint", when(has_boundary, rf"\E{gap}\Q").otherwise(rf"\E{inline_gap}\Q")
        )
        .select("item", pattern.alias("pattern"))
    )


def _filter_standalone_occurrences(
    occurrences: DataFrame, docs: DataFrame, patterns: DataFrame
) -> DataFrame:
    """Keep occurrences whose document matches the item's standalone phrase pattern."""
    candidate_pairs = materialize(occurrences.select("doc_id", "item").distinct())
    standalone_pairs = (
        skew_join(candidate_pairs, materialize(patterns), "item", spread="doc_id")
        .join(docs.select("doc_id", "text"), "doc_id")
        .filter("lower(text) RLIKE pattern")
    )
    return occurrences.join(standalone_pairs, ["doc_id", "item"], "left_semi")


def find_occurrences(
    docs: DataFrame, benchmark: DataFrame, width: int = 8, min_literals: int = 5
) -> DataFrame:
    """Return one row per alignment of a benchmark item's ``width``-token windows in a document.

    ``shift`` is the document token offset where the item would start, ``n_tokens`` counts matched
    item tokens and ``n_changed`` counts replaced slot values. ``consistency`` is 1 when equal slot
    values stay equal and distinct names stay distinct, and decreases with each violation.

    A template match requires at least ``min_literals`` literal tokens across its windows. Items are
    deduplicated by text, keeping the lowest id. A copy is reported once per mode that matches it
    (``verbatim`` or template). Items shorter than ``min_literals`` tokens appear by chance inside
    other sentences, so they must occur as a standalone sentence, line or quotation.
    """
    index = materialize(_build_benchmark_index(benchmark, width, min_literals))

    def count_distinct(expr: str, condition: str) -> str:
        return f"size(collect_set({expr}) FILTER (WHERE {condition}))"

    pair = "struct(original, found)"
    slot_conflicts = (
        f"{count_distinct(pair, 'is_slot')} - {count_distinct('original', 'is_slot')}"
    )
    name_collisions = (
        f"{count_distinct(pair, 'is_name')} - {count_distinct('found', 'is_name')}"
    )
    violations = f"greatest({slot_conflicts}, {name_collisions})"
    occurrences = (
        _align_tokens(docs, index, width)
        .groupBy("doc_id", "item", "verbatim", "item_length", "shift")
        .agg(
            F.expr("collect_set(position) AS positions"),
            F.expr(f"{count_distinct(pair, 'original != found')} AS n_changed"),
            F.expr(
                f"1 - {violations} / greatest({count_distinct(pair, 'is_slot')}, 1) AS consistency"
            ),
            F.expr(f"{count_distinct('position', 'NOT is_slot')} AS n_literals"),
        )
        .filter(f"verbatim OR n_literals >= {min_literals}")
        .drop("n_literals")
        .withColumn("n_tokens", size("positions"))
    )
    is_short = col("item_length") < min(min_literals, width)
    if (phrases := index.filter(is_short)).isEmpty():
        return occurrences
    candidates = materialize(occurrences)
    standalone = _filter_standalone_occurrences(
        candidates.filter(is_short), docs, _build_phrase_patterns(phrases, benchmark)
    )
    return candidates.filter(~is_short).unionByName(standalone)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_literals: int = 5,
    min_tokens: int = 13,
    min_consistency: float = 0.9,
) -> DataFrame:
    """Flag documents that contain benchmark items.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. Returns
    ``doc_id``, ``contaminated``, ``item_ids``, ``n_tokens`` and ``reparameterised`` for each row
    of ``docs``.

    A document contains an item when the consistent occurrences in either mode (verbatim or
    template) cover at least ``min_tokens`` item tokens, or all of a shorter item. Null and empty
    texts never match on either side. Rows with the same id get the same result, and rows with a
    null id are never flagged. Items with a null id flag documents but are not in ``item_ids``.
    """
    group_keys = ("doc_id", "item", "verbatim", "item_length")
    contaminated_docs = (
        find_occurrences(docs, benchmark, width, min_literals)
        .filter(col("consistency") >= min_consistency)
        .selectExpr(*group_keys, "n_changed", "explode(positions) AS position")
        .groupBy(*group_keys)
        .agg(
            F.expr("size(collect_set(position)) AS n_tokens"),
            F.expr("max(n_changed) AS changed"),
        )
        .filter(f"n_tokens >= least({min_tokens}, item_length)")
        .groupBy("doc_id", "item")
        .agg(F.expr("max(n_tokens) AS n_tokens"), F.expr("max(changed) AS changed"))
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_set(item.id)) AS item_ids"),
            F.expr("sum(n_tokens) AS n_tokens"),
            F.expr("max(changed) > 0 AS reparameterised"),
        )
    )
    return (
        docs.select("doc_id")
        .join(contaminated_docs, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_tokens IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(n_tokens, 0) AS n_tokens",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )
