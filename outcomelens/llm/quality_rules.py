"""Rule-based quality filters that compare document histograms with language references, in pure Spark SQL.

A reference holds the relative frequencies (shares) of a language's character classes and common words.
Keyword lists, all-caps text and symbol noise have a large Jensen-Shannon distance from every
reference, regardless of topic.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from outcomelens.functions.sql import (
    aggregate,
    constant,
    double,
    string,
    string_literals,
)
from outcomelens.llm.frames import WORD_PATTERN, WORDS, let, pack_row, unpack_row
from outcomelens.operators.joins import join_broadcast_or_salted
from outcomelens.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_TEXT = "coalesce(string(text), '')"
_SYMBOLS = "#*$%&|<>"
# Non-uppercase letters make up most of a text, so they are stripped before the rare classes are counted.
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{M}"
_DIGITS = r"\p{N}"
_RARE_CLASSES = (r"\p{Lu}", _DIGITS, r""".,;:?'"()\-""", "!", _SYMBOLS)
_ONLY_LETTERS = string(r"\A[\p{L}\p{M}]+\z")
_REFERENCE_TYPE = "array<struct<lang:string,class_shares:array<double>,words:array<string>,word_shares:array<double>>>"


@dataclass(frozen=True)
class LanguageReference:
    """A language's typical character class distribution and the relative frequencies of its common words."""

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class LanguageReferences:
    """The ``widespread`` references, compared with every text, and an optional DataFrame of ``others`` of any size."""

    widespread: Sequence[LanguageReference]
    others: DataFrame | None = None

    def __iter__(self) -> Iterator[LanguageReference]:
        yield from self.widespread
        if self.others is not None:
            yield from (
                LanguageReference(**row.asDict())
                for row in self.others.toLocalIterator()
            )


@dataclass(frozen=True)
class DivergenceLimits:
    """Maximum accepted distances (0 to 1), and minimum text lengths below which a histogram is too noisy to use.

    The distance limits assume long texts. A single address or phone number can skew a short text, so the
    class limit also tolerates ``stray_chars`` unusual characters of any kind and ``stray_digits`` digits.
    """

    class_distance: float = 0.15
    word_distance: float = 0.27
    min_chars: int = 100
    min_words: int = 40
    stray_chars: int = 10
    stray_digits: int = 20


def fit_language_references(
    documents: DataFrame,
    *,
    min_language_share: float = 0.001,
    min_language_words: int = 2_000,
    min_word_share: float = 0.003,
    max_word_chars: int = 6,
) -> LanguageReferences:
    """Fit a reference for each ``lang`` with at least ``min_language_words`` words across all documents.

    Class shares are medians over documents, for robustness to low-quality text. A common word is short,
    alphabetic and accounts for at least ``min_word_share`` of its language. Languages with at least
    ``min_language_share`` of all words are widespread; if none qualify, the largest are used instead.
    Only these are collected to the driver (by default at most 1,000 languages of 333 words each); the
    rest stay in a DataFrame. Rows without a language may span several languages, so they get a
    reference, named '', only if no named language reaches that share.
    """
    texts = documents.selectExpr(
        "coalesce(string(lang), '') AS lang", f"{_TEXT} AS text"
    )
    profile_sql = let(
        "struct(size(words) AS n_words, class_shares AS shares)",
        words=WORDS,
        **_class_bindings(),
    )
    medians = (
        f"percentile(round(shares[{i}], 3), 0.5)" for i in range(len(_RARE_CLASSES) + 3)
    )
    profiles = texts.selectExpr("lang", f"inline(array({profile_sql}))").filter(
        "n_words > 0"
    )
    totals = materialize(
        aggregate(
            profiles,
            ["lang"],
            n_words="sum(n_words)",
            shares=f"array({', '.join(medians)})",
        )
    )
    languages = totals.filter(
        f"n_words >= {min_language_words} AND array_max(shares) > 0"
    )
    if languages.isEmpty():
        return LanguageReferences([])

    short_words = texts.selectExpr("lang", f"explode({WORDS}) AS word").filter(
        f"length(word) <= {max_word_chars}"
    )
    word_counts = aggregate(short_words, ["lang", "word"], uses="count(*)")
    word_stats = join_broadcast_or_salted(
        word_counts, languages.select("lang", "n_words"), "lang", spread_by=["word"]
    )
    # As a filter, the regex would be pushed down below the aggregation and run on every word occurrence.
    entry_sql = (
        f"IF(word RLIKE {_ONLY_LETTERS}, struct(word, uses / n_words AS share), NULL)"
    )
    frequent_words = word_stats.filter(f"uses >= {double(min_word_share)} * n_words")
    common_words = aggregate(
        frequent_words, ["lang"], common=f"sort_array(collect_list({entry_sql}))"
    )
    references_df = materialize(
        languages.join(common_words, "lang", "left").selectExpr(
            "lang",
            "n_words",
            "transform(shares, share -> share / aggregate(shares, 0D, (total, part) -> total + part)) AS class_shares",
            "coalesce(common.word, array()) AS words",
            "coalesce(common.share, array()) AS word_shares",
        )
    )

    word_threshold = min_language_share * totals.selectExpr("sum(n_words)").first()[0]
    top_languages = languages.orderBy(languages.n_words.desc(), "lang").take(
        int(1 / min_language_share)
    )
    langs = [row.lang for row in top_languages if row.n_words >= word_threshold] or [
        row.lang for row in top_languages
    ]
    is_widespread = (
        f"lang IN ({string_literals([lang for lang in langs if lang] or langs)})"
    )
    rows = references_df.filter(is_widespread).drop("n_words").collect()
    others = references_df.filter(f"NOT {is_widespread} AND lang != ''").drop("n_words")
    widespread = [LanguageReference(**row.asDict()) for row in sorted(rows)]
    return LanguageReferences(widespread, None if others.isEmpty() else others)


def with_quality_verdict(
    documents: DataFrame,
    references: LanguageReferences | Sequence[LanguageReference],
    limits: DivergenceLimits = DivergenceLimits(),
) -> DataFrame:
    """Add quality metrics computed over the full ``text``, and the pass/fail flag ``kept``.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty ones) or with over
    30% of their words in repeated 8-grams. Any other text is kept if both distances to its own language
    or to any widespread language are within the limits. ``nearest_lang`` is the best match, so a wrong
    or null ``lang`` does not cause a document in a widespread language to be rejected. If ``lang`` has
    no reference, only the class distance is checked; with no references at all, only the base rules apply.
    Duplicate rows get identical results, and existing columns with the same names are replaced. Texts
    are shuffled only if ``references.others`` is too large to broadcast.
    """
    if not isinstance(references, LanguageReferences):
        references = LanguageReferences(references)
    fails_base_rules = f"size(words) < {MIN_WORDS} OR 100 * repeats > {MAX_REPEAT_PERCENT}L * size(words)"
    metrics = {
        "n_words": "bigint(size(words))",
        "word_chars": "bigint(word_chars)",
        "n_symbols": f"bigint({_count_class_chars('rare_chars', _SYMBOLS)})",
        "n_dup_lines": "bigint(size(lines) - size(array_distinct(lines)))",
        "n_repeat_words": "repeats",
        "base_failed": fails_base_rules,
        "kept": f"NOT ({fails_base_rules}) AND coalesce(nearest.excess <= 1, true)",
        "nearest_lang": "nearest.lang",
        "class_distance": "nearest.class_distance",
        "word_distance": "nearest.word_distance",
    }
    verdict_sql = let(
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in metrics.items())})",
        words=WORDS,
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {WORD_PATTERN})",
        repeats=_count_repeated_words("words"),
        **_class_bindings(),
        nearest=_nearest_reference(references, limits),
    )
    packed = pack_row(documents, text=_TEXT, lang="string(lang)")
    if references.others is not None:
        lookup_df = references.others.selectExpr(
            "lang", "struct(lang, class_shares, words, word_shares) AS own"
        )
        packed = join_broadcast_or_salted(
            packed, lookup_df, "lang", spread_by=["string(row)"]
        )
    return unpack_row(
        packed.selectExpr("row", f"inline(array({verdict_sql}))"), *metrics
    )


def jensen_shannon_distance(left: str, right: str) -> str:
    """Build SQL for the Jensen-Shannon distance between two probability arrays: 0 if equal, 1 if disjoint."""
    term = "IF(p > 0, p * log2(2 * p / (p + q)), 0D) + IF(q > 0, q * log2(2 * q / (p + q)), 0D)"
    total = f"aggregate(zip_with({left}, {right}, (p, q) -> {term}), 0D, (total, term) -> total + term)"
    return f"sqrt(greatest({total} / 2, 0D))"


def _count_class_chars(text: str, character_class: str) -> str:
    return f"length(regexp_replace({text}, {string(f'[^{character_class}]+')}, ''))"


def _class_bindings() -> dict[str, str]:
    """Return ``let`` bindings that compute character class shares from ``text`` and ``words``.

    The classes are whitespace, plain letters, each rare class and all remaining characters.
    """
    counts = ["length(text) - word_chars", "word_chars - length(rare_chars)"]
    counts += [
        _count_class_chars("rare_chars", character_class)
        for character_class in _RARE_CLASSES
    ]
    plain_pattern = string(rf"[a-z\x20\x09-\x0D{_PLAIN_LETTERS}]+")
    shares = let(
        f"transform(array({', '.join(counts)}), n -> n / n_chars)",
        n_chars="greatest(length(text), 1)",
    )
    return {
        "word_chars": "length(concat_ws('', words))",
        "rare_chars": f"regexp_replace(text, {plain_pattern}, '')",
        "class_shares": _append_remainder_share(shares),
    }


def _append_remainder_share(shares: str) -> str:
    remainder = (
        "greatest(1 - aggregate(listed, 0D, (total, share) -> total + share), 0D)"
    )
    return let(f"concat(listed, array({remainder}))", listed=shares)


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by repeated n-grams. Texts without any skip the sort.

    N-grams are compared by 64-bit hashes, built by repeatedly doubling the window size. Slicing out
    each n-gram would take quadratic time, because Spark copies the whole array for every slice.
    """
    hashes = words
    for step in (1 << power for power in range(REPEAT_WINDOW.bit_length() - 1)):
        hashes = let(
            f"zip_with(runs, slice(runs, {step + 1}, size(runs)), (a, b) -> xxhash64(a, b))",
            runs=hashes,
        )
    is_repeated = "entry.phrase <=> get(ranked, i - 1).phrase OR entry.phrase <=> get(ranked, i + 1).phrase"
    new_word_count = f"least(place - get(places, i - 1), {REPEAT_WINDOW})"
    covered_word_count = let(
        f"aggregate(transform(places, (place, i) -> {new_word_count}), 0L, (total, n) -> total + n)",
        ranked="sort_array(transform(phrases, (phrase, i) -> struct(phrase AS phrase, i AS place)))",
        places=f"sort_array(filter(ranked, (entry, i) -> {is_repeated}).place)",
    )
    repeated_word_count = let(
        f"IF(size(array_distinct(phrases)) = size(phrases), 0L, {covered_word_count})",
        phrases=f"slice({hashes}, 1, size({words}) - {REPEAT_WINDOW - 1})",
    )
    return f"IF(size({words}) <= {REPEAT_WINDOW}, 0L, {repeated_word_count})"


def _nearest_reference(references: LanguageReferences, limits: DivergenceLimits) -> str:
    """Build SQL that selects the reference with the lowest ``excess``, the larger of its two distance-to-limit ratios.

    If ``references.others`` is set, texts in those languages must have their reference in the ``own`` column.
    """
    vocabulary = sorted(
        {word for reference in references.widespread for word in reference.words}
    )
    candidates = constant(
        [asdict(reference) for reference in references.widespread], _REFERENCE_TYPE
    )
    is_common = f"word IN ({string_literals(vocabulary or [''])})"
    widespread_langs = [reference.lang for reference in references.widespread]
    has_no_reference = (
        f"coalesce(lang NOT IN ({string_literals(widespread_langs or [''])}), false)"
    )
    if references.others is not None:
        candidates = f"IF(own IS NULL, {candidates}, concat({candidates}, array(own)))"
        is_common += " OR array_contains(own.words, word)"
        has_no_reference += " AND own IS NULL"

    doc_shares = "transform(reference.words, word -> coalesce(try_element_at(word_shares, word), 0D))"
    # Sampling noise alone gives n words drawn from the reference a squared distance of about bins / (8 n ln 2).
    sampling_noise = "size(reference.words) / (8 * ln(2) * size(words))"
    word_excess = (
        f"word_distance / sqrt({double(limits.word_distance**2)} + {sampling_noise})"
    )
    # In n characters, each one from a class missing in the reference adds about 1 / (2 n) to the squared distance.
    tolerance = f"{limits.stray_chars} + least({_count_class_chars('rare_chars', _DIGITS)}, {limits.stray_digits})"
    class_limit = f"sqrt({double(limits.class_distance**2)} + ({tolerance}) / (2D * greatest(length(text), 1)))"
    excess = f"""greatest(
        IF(length(text) < {limits.min_chars}, 0D, class_distance / class_limit),
        IF(size(words) < {max(limits.min_words, 1)} OR ({has_no_reference}), 0D, {word_excess}))"""
    comparison_sql = let(
        f"struct({excess} AS excess, class_distance AS class_distance, word_distance AS word_distance,"
        " reference.lang AS lang)",
        class_distance=jensen_shannon_distance(
            "class_shares", "reference.class_shares"
        ),
        word_distance=jensen_shannon_distance(
            _append_remainder_share(doc_shares),
            _append_remainder_share("reference.word_shares"),
        ),
    )
    word_share = "(size(common) - size(array_remove(common, word))) / size(words)"
    return let(
        f"array_min(transform({candidates}, reference -> {comparison_sql}))",
        class_limit=class_limit,
        common=f"filter(words, word -> {is_common})",
        seen="array_distinct(common)",
        word_shares=f"map_from_arrays(seen, transform(seen, word -> {word_share}))",
    )
