"""License detection by diagonal voting, using only built-in DataFrame functions.

Each word trigram in a text is hashed and joined to an inverted index of template n-grams. Each hit votes
for a diagonal: its position in the text minus its position in the template. A verbatim copy puts all
votes on one diagonal, while each inserted or deleted word shifts the remaining votes to an adjacent one.
Nearby diagonals are therefore merged into a span, which is then verified against the matched words.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from logsilt.functions.basics import evaluate_once
from logsilt.llm.license_templates import TEMPLATES, Template
from logsilt.llm.tables import row_number, stored, text_or_empty

_NGRAM_WORDS = 3
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Maximum gap between consecutive diagonals in a band. The gap is also capped at a quarter of the template length.
_MAX_SHIFT = 8

_TEMPLATE_COLUMNS = ("template", "label", "template_words", "decisive_places")
_POSTING_SCHEMA = "template string, label string, template_words int, decisive_places array<int>, place int, gram array<string>"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and the ``spans`` matching a template, in text order.

    Matching ignores ASCII case and punctuation, and word positions are zero-based. Each span has
    ``first_word``, ``last_word``, ``template``, ``label`` and ``similarity``: the number of matching words
    divided by the span or template length, whichever is greater. Every occurrence produces a span, and
    spans from different templates may overlap. Null or empty texts have no words and no spans. The
    templates are held in memory and broadcast.
    """
    postings = [
        posting for template in templates for posting in _build_postings(template)
    ]
    hits = stored(_find_ngram_hits(docs, postings))
    spans = _verify_bands(_merged(_count_diagonal_votes(hits))).where(
        col("span.similarity") >= min_similarity
    )
    doc_spans = spans.groupBy("row_no").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    result_df = (
        hits.where(col("at") == 0)
        .select("row_no", "doc_id", "n_words")
        .join(doc_spans, "row_no", "left")
    )
    return result_df.select(
        "doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _build_postings(template: Template) -> list[dict]:
    """Build one posting per template n-gram. A template with fewer than three words is a single n-gram."""
    words = _split_words(template.text)
    decisive = _split_words(template.decisive)
    width = min(_NGRAM_WORDS, len(words))
    start = next(
        (
            pos
            for pos in range(len(words))
            if words[pos : pos + len(decisive)] == decisive
        ),
        None,
    )
    if start is None or 0 < len(decisive) < width:
        raise ValueError(
            f"template {template.name} has no words, or its decisive part is too short or not in it"
        )
    metadata = (
        template.name,
        template.label,
        len(words),
        list(range(start, start + len(decisive) - width + 1)),
    )
    positions = range(len(words) - width + 1)
    return [
        dict(zip(_TEMPLATE_COLUMNS, metadata), place=pos, gram=words[pos : pos + width])
        for pos in positions
    ]


def _split_words(text: str) -> list[str]:
    return [
        word for word in re.split(_SEPARATORS, text.encode().lower().decode()) if word
    ]


def _ngram_hash(words_col: str, start: Column, width: int) -> Column:
    return xxhash64(*(get(words_col, start + offset) for offset in range(width)))


def _build_ngram_index(
    spark: SparkSession, postings: list[dict], width: int
) -> DataFrame:
    """Index the postings of the given width by hash, using a literal so executors need no Python to read them."""
    postings_json = lit(
        json.dumps([posting for posting in postings if len(posting["gram"]) == width])
    )
    postings_array = from_json(postings_json, f"array<struct<{_POSTING_SCHEMA}>>")
    postings_df = spark.range(1, numPartitions=1).select(
        explode(postings_array).alias("posting")
    )
    return postings_df.groupBy(
        _ngram_hash("posting.gram", lit(0), width).alias("hash")
    ).agg(collect_list("posting"))


def _find_ngram_hits(docs: DataFrame, postings: list[dict]) -> DataFrame:
    """Return the positions (``at``) whose n-gram hash matches a template, plus position 0 of every text.

    Uses broadcast joins to avoid a shuffle.
    """
    words = array_remove(
        split(translate(text_or_empty(), _CAPITALS, _CAPITALS.lower()), _SEPARATORS), ""
    )
    texts = docs.select("doc_id", "text", row_number().alias("row_no"))
    texts = texts.select("doc_id", "row_no", evaluate_once(words).alias("words"))
    positions = texts.select("*", posexplode_outer("words").alias("at", "word")).fillna(
        {"at": 0}
    )
    posting_cols = []
    for width in sorted({len(posting["gram"]) for posting in postings}):
        posting_cols.append(f"postings{width}")
        index = _build_ngram_index(docs.sparkSession, postings, width).toDF(
            f"hash{width}", posting_cols[-1]
        )
        hashed_df = positions.withColumn(
            f"hash{width}", _ngram_hash("words", col("at"), width)
        )
        positions = hashed_df.join(broadcast(index), f"hash{width}", "left")
    return positions.where(
        (col("at") == 0) | coalesce(*posting_cols).isNotNull()
    ).select(
        "row_no",
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        "at",
        F.slice("words", col("at") + 1, _NGRAM_WORDS).alias("seen"),
        concat(*(coalesce(col_name, array()) for col_name in posting_cols)).alias(
            "postings"
        ),
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Collect the votes for each diagonal. All later steps run per document, so this is their only shuffle."""
    votes = hits.select("row_no", "at", "seen", inline("postings")).repartition(
        "row_no"
    )
    vote = struct("at", "place", "seen", "gram")
    diagonal = (col("at") - col("place")).alias("diagonal")
    return votes.groupBy("row_no", *_TEMPLATE_COLUMNS, diagonal).agg(
        collect_list(vote).alias("votes")
    )


def _merged(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and collect the votes for each band."""
    window = Window.partitionBy("row_no", "template").orderBy("diagonal")
    shift = col("diagonal") - lag("diagonal").over(window)
    gaps_df = diagonals.withColumn(
        "apart", shift > least(lit(_MAX_SHIFT), floor(col("template_words") / 4))
    )
    bands_df = gaps_df.withColumn("band", count_if("apart").over(window))
    return bands_df.groupBy("row_no", *_TEMPLATE_COLUMNS, "band").agg(
        flatten(collect_list("votes")).alias("votes")
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Compute each band's ``span``, discarding hash collisions by comparing each vote's words with the template."""

    def get_covered_positions(field: str) -> Column:
        ranges = transform(
            "votes",
            lambda vote: sequence(vote[field], vote[field] + size(vote["gram"]) - 1),
        )
        return array_distinct(flatten(ranges))

    valid_votes = F.filter(
        "votes",
        lambda vote: F.slice(vote["seen"], 1, size(vote["gram"])) == vote["gram"],
    )
    bands = bands.withColumn("votes", evaluate_once(valid_votes)).where(
        size("votes") > 0
    )
    bands = bands.where(size(array_except("decisive_places", "votes.place")) == 0)
    bands = bands.withColumn("covered", evaluate_once(get_covered_positions("at")))
    first = array_min("covered").cast("bigint")
    last = array_max("covered").cast("bigint")
    n_matched = least(size("covered"), size(get_covered_positions("place")))
    similarity = (n_matched / greatest("template_words", last - first + 1)).alias(
        "similarity"
    )
    span = struct(
        first.alias("first_word"),
        last.alias("last_word"),
        "template",
        "label",
        similarity,
    )
    return bands.select("row_no", evaluate_once(span).alias("span"))
