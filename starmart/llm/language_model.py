"""Score texts with a neural language model trained on the corpus itself.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The most
frequent words get their own symbols; every other word is hashed into a class by its last two bytes.
A log-bilinear model predicts the next symbol, and a class's probability is distributed over its
words in proportion to their smoothed counts::

    P(word | context) = P(symbol | context) * (count + 0.5) / mass of the symbol

Each class reserves a pseudocount of 0.5 for out-of-vocabulary words. This keeps the softmax small
with an unbounded vocabulary, which is a Spark table. Only its most frequent words are broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from starmart.llm.arrays import binary_values, list_array, counts_to_row_indices, mix64
from starmart.llm.frames import select_id_and_text, split_batches, map_text_batches
from starmart.llm.log_bilinear import END_SYMBOL, LogBilinear
from starmart.llm.words import split_at_spaces
from starmart.sources.scratch import materialize, stores_result

PSEUDOCOUNT = 0.5
# End-of-text marker in the vocabulary. The empty string cannot collide with a real word.
END_TOKEN = ""
MAX_BROADCAST_WORD_BYTES = 64

# Cumulative percentage of documents trained on at each averaging of the per-task models.
# Averaging is more frequent early in training, while the weights are still changing quickly.
_AVERAGING_SCHEDULE = (0, 2, 10, 40, 100)
# Larger batches have a higher share of repeated words, which are only looked up once.
_TEXT_BYTES_PER_BATCH = 8 * 1024**2


@dataclass(frozen=True)
class SymbolTable:
    """Maps tokens to ids: the end token, then the ``shortlist``, then ``classes`` for the rest."""

    shortlist: tuple[str, ...]
    classes: int

    def __len__(self) -> int:
        return 1 + len(self.shortlist) + self.classes

    def of(self, words: pa.Array) -> np.ndarray:
        shortlist_ids = pc.index_in(
            words, pa.array([END_TOKEN, *self.shortlist], words.type)
        )
        data, offsets = binary_values(words)
        padded = np.concatenate([np.zeros(2, np.uint8), data])
        second_last = np.where(np.diff(offsets) > 1, padded[offsets[1:]], 0).astype(
            np.uint64
        )
        classes = mix64(second_last << 8 | padded[offsets[1:] + 1]) % self.classes
        class_ids = (1 + len(self.shortlist) + classes).astype(np.int32)
        return pc.coalesce(shortlist_ids, pa.array(class_ids)).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. The ``vocabulary`` table holds each ``word`` and its ``count``."""

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    symbols: SymbolTable
    masses: np.ndarray
    network: LogBilinear


def train_language_model(
    documents: DataFrame,
    shortlist: int = 255,
    classes: int = 256,
    width: int = 16,
    context: int = 3,
) -> LanguageModel:
    """Count the tokens in ``documents`` and train the model for one epoch.

    Each task trains a copy of the network on its partition, and the copies are averaged
    periodically. Counts are therefore exact, but the weights vary slightly with the partitioning.
    Null texts are treated as empty, and rows are not deduplicated. With no documents, the
    distribution over symbols is uniform.
    """
    texts = select_id_and_text(documents)
    vocabulary = materialize(_count_tokens(texts), "vocabulary")
    top_words = _filter_short_words(vocabulary).filter(col("word") != END_TOKEN)
    top_words = top_words.orderBy(desc("count"), "word").limit(shortlist)
    symbols = SymbolTable(tuple(row.word for row in top_words.collect()), classes)

    token_counts, distinct_counts = _totals_by_symbol(vocabulary, symbols)
    vocab_sizes = np.maximum(
        distinct_counts + (np.arange(len(symbols)) > len(symbols.shortlist)), 1
    )
    masses = token_counts + PSEUDOCOUNT * vocab_sizes

    network = LogBilinear(masses / masses.sum(), width, context)
    bucket = pmod(xxhash64("doc_id"), lit(_AVERAGING_SCHEDULE[-1]))
    for start, end in pairwise(_AVERAGING_SCHEDULE):
        network = _train_and_average(
            network, symbols, texts.filter(bucket.between(start, end - 1)), seed=start
        )
    return LanguageModel(
        vocabulary,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        symbols,
        masses,
        network,
    )


@stores_result
def score_documents(
    documents: DataFrame, model: LanguageModel, max_broadcast_words: int = 500_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the whole
    text, and ``base_score`` is its smoothed unigram baseline. A null or empty text consists of just
    the end token. Rows are scored independently, including those with null or duplicate ids.

    Counts for words beyond ``max_broadcast_words`` are looked up with a join, with the same result.
    """
    scored = materialize(
        _score_in_context(
            select_id_and_text(documents), model, max_broadcast_words
        ).withColumn("row", monotonically_increasing_id()),
        "scores",
    )
    # The first pass scored all rare words as out-of-vocabulary; correct those seen in training.
    corrections = (
        scored.select("row", explode("rare_words").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(F.log10(col("count") / PSEUDOCOUNT + 1)).alias("rare_gain"),
        )
    )
    count_score = col("by_counts") + zeroifnull("rare_gain")
    total_mass = model.tokens + PSEUDOCOUNT * (model.distinct_tokens + 1)
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (count_score - col("n_tokens") * log10(total_mass)).alias("base_score"),
        (count_score + col("by_context")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's distinct words, each word's dictionary index, and the word count per text."""
    words = split_at_spaces(pc.ascii_lower(texts))
    encoded = words.strings().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.counts


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        dictionary, indices, _ = _tokenize(batch["text"])
        return {
            "word": pa.concat_arrays([dictionary, pa.array([END_TOKEN])]),
            "count": np.append(np.bincount(indices), len(batch)),
        }

    partial_counts = map_text_batches(
        texts, count_batch, "word string, count long", size=_TEXT_BYTES_PER_BATCH
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _filter_short_words(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.filter(octet_length("word") <= MAX_BROADCAST_WORD_BYTES)


def _totals_by_symbol(vocabulary: DataFrame, symbols: SymbolTable) -> np.ndarray:
    """Return the total and distinct token counts for each symbol."""

    @arrow_udf("int")
    def to_symbol_id(words: pa.Array) -> pa.Array:
        return pa.array(symbols.of(words))

    totals = np.zeros((2, len(symbols)), np.int64)
    symbol_counts = vocabulary.groupBy(to_symbol_id("word")).agg(
        F.sum("count"), count("*")
    )
    for symbol, *counts in symbol_counts.collect():
        totals[:, symbol] = counts
    return totals


def _train_and_average(
    network: LogBilinear, symbols: SymbolTable, texts: DataFrame, seed: int
) -> LogBilinear:
    """Train a copy of ``network`` per partition and average the copies, weighted by token count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network, token_count = network.fork(), 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in split_batches(batches, size=_TEXT_BYTES_PER_BATCH):
            dictionary, indices, word_counts = _tokenize(batch["text"])
            local_network.train(symbols.of(dictionary)[indices], word_counts, rng)
            token_count += len(indices) + len(word_counts)
        if token_count:
            params = local_network.state.ravel()
            param_idx = np.arange(len(params))
            yield pa.record_batch(
                {
                    "place": param_idx,
                    "value": params,
                    "tokens": np.full_like(param_idx, token_count),
                }
            )

    weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
    partition_params = texts.mapInArrow(
        train_partition, "place long, value float, tokens long"
    )
    mean_params = (
        partition_params.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
    )
    averaged = network.fork()
    np.put(
        averaged.state, mean_params["place"].to_numpy(), mean_params["value"].to_numpy()
    )
    return averaged


def _collect_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short words and their counts, using a power-of-two minimum count."""
    bucketed = _filter_short_words(vocabulary).withColumn("level", floor(log2("count")))
    histogram = sorted(
        bucketed.groupBy("level").agg(count("*")).collect(), reverse=True
    )
    bucket_count = np.cumsum([size for _, size in histogram]).searchsorted(
        limit, side="right"
    )
    is_frequent = col("level").isin([level for level, _ in histogram[:bucket_count]])
    return (
        bucketed.filter(is_frequent).select("word", "count").toArrow().combine_chunks()
    )


def _score_in_context(
    texts: DataFrame, model: LanguageModel, max_words: int
) -> DataFrame:
    """Compute each text's count and context scores, and list the ``rare_words`` left to look up."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(model.vocabulary, max_words)
    )
    symbols = model.symbols
    network = model.network
    log_masses = np.log10(model.masses)

    def score_batch(batch: pa.RecordBatch) -> dict:
        dictionary, indices, word_counts = _tokenize(batch["text"])
        symbol_ids = symbols.of(dictionary)[indices]
        context_scores = network.log_probabilities(symbol_ids, word_counts) / log(10)

        end_offsets = np.cumsum(word_counts)
        rows = counts_to_row_indices(word_counts + 1)
        context_scores -= log_masses[np.insert(symbol_ids, end_offsets, END_SYMBOL)]
        indices = np.insert(indices, end_offsets, len(dictionary))
        dictionary = pa.concat_arrays([dictionary, pa.array([END_TOKEN])])
        vocab_indices = pc.index_in(
            dictionary, broadcast_vocab.value["word"].cast(dictionary.type)
        )
        counts = (
            broadcast_vocab.value["count"].take(vocab_indices).fill_null(0).to_numpy()
        )
        is_rare = (counts == 0)[indices]
        rare_counts = np.bincount(rows[is_rare], minlength=len(batch))
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": word_counts + 1,
            "n_known": word_counts + 1 - rare_counts,
            "by_counts": np.bincount(rows, np.log10(counts + PSEUDOCOUNT)[indices]),
            "by_context": np.bincount(rows, context_scores),
            "rare_words": list_array(dictionary.take(indices[is_rare]), rare_counts),
        }

    schema = (
        "doc_id long, n_tokens long, n_known long, by_counts double, by_context double,"
        " rare_words array<string>"
    )
    return map_text_batches(texts, score_batch, schema, size=_TEXT_BYTES_PER_BATCH)
