"""Word-level language identification, including for code-switched text.

A conditional random field (CRF) combines each word's affixes, character n-grams and lexicon entry
with learned transition costs between languages. Labels are only available per document, so the
model is trained on synthetic sequences that concatenate segments of different documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from strainscope.llm import arrays, crf
from strainscope.llm.rows import nest_columns, unnest_columns
from strainscope.llm.session import ship_code, workspace
from strainscope.llm.words import TokenizedTexts, split_words
from strainscope.runtime import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SPAN_TYPE = pa.struct(
    {"first_word": pa.int64(), "n_words": pa.int64(), "lang": pa.string()}
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)

# Batch size limits for decoding (text bytes times languages) and for feature extraction (words).
_DECODE_BUDGET = 24 << 20
_WORDS_PER_STEP = 1 << 12
_MIN_LEXICON_COUNT = 3
_LEXICON_BANDS = 4
_SEGMENTS_PER_SEQUENCE = 3
_OVERSAMPLING = 8


@dataclass(frozen=True)
class LanguageConfig:
    """Training configuration for the language identification model.

    The lexicon is built from all labelled text. It keeps words with a relative frequency of at least
    ``1 / lexicon_words`` in a language, and hence at most ``lexicon_words`` per language. The weights
    are fitted on at most ``max_examples`` documents, split evenly across languages, using one random
    segment of ``example_chars`` characters from each.
    """

    lexicon_words: int = 20_000
    max_examples: int = 3000
    example_chars: int = 400
    steps: int = 40
    l2: float = 3.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: sorted languages, a (word, tag) lexicon and a CRF (None if there are no languages)."""

    languages: tuple[str, ...]
    lexicon: pa.Table
    chain: crf.LinearChainCRF | None

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's dominant language, that language's share of the words, and the language spans."""
        vocab, doc_ids, word_ids = extract_normalized_words(
            texts if self.chain else pa.nulls(len(texts), texts.type)
        )
        if not len(word_ids):
            return pa.repeat(
                pa.scalar((UNDETERMINED, 0.0, []), _PREDICTION_TYPE), len(texts)
            )
        chunks = (
            vocab[start : start + _WORDS_PER_STEP]
            for start in range(0, len(vocab), _WORDS_PER_STEP)
        )
        potentials = np.concatenate(
            [
                self.chain.potentials(_extract_features(chunk, self.lexicon))
                for chunk in chunks
            ]
        )
        n_words = np.bincount(doc_ids, minlength=len(texts))
        posterior, _ = self.chain.forward_backward(potentials[word_ids], n_words)

        languages = pa.array([*self.languages, UNDETERMINED])
        labels = posterior.argmax(axis=1)
        prob_sums = np.array(
            [np.bincount(doc_ids, probs, len(texts)) for probs in posterior.T]
        )
        lang_pred = languages.take(
            np.where(n_words > 0, prob_sums.argmax(axis=0), len(self.languages))
        )
        starts = np.flatnonzero(arrays.flag_changes(doc_ids, labels))
        span_ranges = starts - arrays.lengths_to_offsets(n_words)[
            doc_ids[starts]
        ], np.diff(starts, append=len(labels))
        flat_spans = pa.StructArray.from_arrays(
            [*span_ranges, languages.take(labels[starts])], type=_SPAN_TYPE
        )
        spans = arrays.to_list_array(
            flat_spans, np.bincount(doc_ids[starts], minlength=len(texts))
        )
        score = prob_sums.max(axis=0) / np.where(n_words > 0, prob_sums.sum(axis=0), 1)
        return pa.StructArray.from_arrays(
            [lang_pred, score, spans], type=_PREDICTION_TYPE
        )


def extract_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, strip non-letters and drop words that become empty."""
    vocab, doc_ids, word_ids = split_words(texts)
    normalized = pc.replace_substring_regex(pc.utf8_lower(vocab), r"\PL+", "")
    encoded = pc.if_else(pc.equal(normalized, ""), None, normalized).dictionary_encode()
    word_ids = encoded.indices.fill_null(-1).to_numpy()[word_ids]
    return TokenizedTexts(
        encoded.dictionary, doc_ids[word_ids >= 0], word_ids[word_ids >= 0]
    )


def _extract_features(
    words: pa.Array, lexicon: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    tags = arrays.column(lexicon, "tag").take(
        pc.index_in(words, arrays.column(lexicon, "word"))
    )
    return crf.extract_word_features(words, tags.fill_null(0).to_numpy())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            vocab, _, word_ids = extract_normalized_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            columns = [pa.repeat(language, len(vocab)), vocab, np.bincount(word_ids)]
            yield pa.record_batch(columns, ["lang", "word", "n"])


def _build_lexicon(labelled_docs: DataFrame, config: LanguageConfig) -> pa.Table:
    """Return (word, tag) for frequent words. The tag hashes the dominant language and a bucketed confidence."""
    batch_counts = labelled_docs.mapInArrow(
        _count_words, "lang string, word string, n long"
    )
    counts = materialize(
        batch_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(broadcast(totals), "lang").withColumn(
        "rate", col("n") / col("total")
    )
    frequent = rates.where(
        (col("n") >= _MIN_LEXICON_COUNT) & (col("rate") * config.lexicon_words >= 1)
    )
    dominant_lang = F.max(struct("rate", "lang"))["lang"]
    confidence = F.round(_LEXICON_BANDS * F.max("rate") / F.sum("rate"))
    return (
        frequent.groupBy("word")
        .agg(xxhash64(dominant_lang, confidence).alias("tag"))
        .toArrow()
        .combine_chunks()
    )


def _sample_segments(
    labelled_docs: DataFrame,
    doc_counts: DataFrame,
    max_per_language: int,
    config: LanguageConfig,
) -> pa.Table:
    """Sample distinct (lang, text) segments, ordered by a seeded hash.

    Prefiltering limits the shuffle to a small multiple of the required sample size.
    """
    hashed = labelled_docs.withColumn("draw", xxhash64(lit(config.seed), "text"))
    is_candidate = pmod("draw", "n_docs") < _OVERSAMPLING * max_per_language
    candidates = hashed.join(broadcast(doc_counts), "lang").where(is_candidate)
    start = 1 + pmod(
        "draw", greatest(length("text") - config.example_chars, lit(1))
    ).cast("int")
    segments = candidates.withColumn(
        "text", substring("text", start, config.example_chars)
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    valid_segments = segments.where(col("text").rlike(r"\p{L}")).distinct()
    sample = valid_segments.withColumn("place", row_number).where(
        col("place") <= max_per_language
    )
    return sample.toArrow().sort_by([("draw", "ascending"), ("lang", "ascending")])


def _fit_on_spliced_text(
    sample: pa.Table, lexicon: pa.Table, config: LanguageConfig
) -> LanguageModel:
    """Fit the model on code-switched sequences built by concatenating randomly truncated segments."""
    rng = np.random.default_rng(config.seed)
    sample = sample.take(rng.permutation(len(sample)))
    vocab, segment_ids, word_ids = extract_normalized_words(
        arrays.column(sample, "text")
    )
    if not len(word_ids):
        return LanguageModel((), lexicon, None)
    n_words = np.bincount(segment_ids)
    n_selected = np.ceil(n_words * rng.random(len(n_words))).astype(np.int64)
    selected = arrays.expand_ranges(arrays.lengths_to_offsets(n_words)[:-1], n_selected)
    word_languages = arrays.numbers(sample, "lang").astype(str)[segment_ids[selected]]
    languages, labels = np.unique(word_languages, return_inverse=True)
    unique_word_ids, token_ids = np.unique(word_ids[selected], return_inverse=True)
    lengths = np.bincount(segment_ids[selected] // _SEGMENTS_PER_SEQUENCE)
    features = _extract_features(vocab.take(unique_word_ids), lexicon)
    crf_model = crf.fit_crf(
        features, token_ids, labels, lengths, config.steps, config.l2
    )
    return LanguageModel(tuple(languages.tolist()), lexicon, crf_model)


def fit_language_model(
    docs: DataFrame, config: LanguageConfig = LanguageConfig()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null in either or no letters."""
    labelled_docs = docs.select("lang", "text").dropna()
    with workspace(docs.sparkSession):
        doc_counts = materialize(
            labelled_docs.groupBy("lang").agg(count("*").alias("n_docs"))
        )
        if (n_languages := doc_counts.count()) > MAX_LANGUAGES:
            raise ValueError(
                f"{n_languages} languages are more than the {MAX_LANGUAGES} that a model holds"
            )
        lexicon = _build_lexicon(labelled_docs, config)
        max_per_language = max(1, config.max_examples // max(1, n_languages))
        sample = _sample_segments(labelled_docs, doc_counts, max_per_language, config)
    return _fit_on_spliced_text(sample, lexicon, config)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns from each document's full text, without a shuffle.

    Forward-backward gives each word a probability per language. ``lang_pred`` is the language with
    the highest mean probability (the first in model order on a tie), and ``score`` is that mean.
    ``spans`` lists (first_word, n_words, lang) for each run of words with the same most likely
    language, counting only words that contain a letter.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had
    no training data. Other columns are never read, so they may contain nulls or duplicates; they
    pass through unless an output column has the same name. Empty input produces empty output.
    """
    ship_code(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = _DECODE_BUDGET // max(len(model.languages), 4)

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def label_words(texts: pa.Array) -> pa.Array:
        text_slices = arrays.iter_text_slices(texts, slice_bytes)
        return pa.concat_arrays(
            [
                broadcast_model.value.label(texts[text_slice])
                for text_slice in text_slices
            ]
        )

    return unnest_columns(
        nest_columns(docs, found=label_words("text")).select("row", "found.*"),
        *_PREDICTION_TYPE.names,
    )
