"""Multi-label toxicity classification with a classifier chain (Read et al., 2009).

Each category has a logistic regression model over its selected words, a few style features, and the probabilities of
the preceding categories. Training uses out-of-fold predictions for those probabilities, so that later models weight
earlier ones by how well they perform on unseen text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    lower,
    pmod,
    xxhash64,
)

from shipshelf.llm.arrays import (
    sizes_to_offsets,
    group_offsets,
    to_list_array,
    flatten_list_array,
)
from shipshelf.llm.fitting import minimize
from shipshelf.llm.tables import (
    bounded_sample,
    scratch_tables,
    configure_arrow_batch_size,
)
from shipshelf.llm.words import Words, make_text_udf
from shipshelf.operators.joins import broadcast_if_small

# Maximum number of labelled documents used to fit a chain.
MOST_EXAMPLES = 30_000
NUM_FOLDS = 5

# The categories that ``build_training_examples`` derives from the raw labels, in chain order.
CATEGORIES = ("spam", "insult", "toxic")
# Common English insults. Used only to assign the insult category to documents already labelled toxic.
INSULTS = (
    "clown coward creep cretin dumb fool freak idiot imbecile jerk liar loser moron pathetic scum stupid ugly worthless"
).split()

# A word is selected for a category if it reaches this odds ratio and the G-test finds the association significant.
_MIN_ODDS_RATIO = 4
_MIN_G_STATISTIC = 12
_L2_PENALTY = 0.05
_NUM_STYLE_FEATURES = 3
_UPPERCASE_TABLE = bytes(bytes([byte]).isupper() for byte in range(256))
_SYMBOL_TABLE = bytes(byte in b"!#$%&*<>^{|}~" for byte in range(256))
_FEATURES_SCHEMA = (
    "struct<words array<bigint>, strengths array<double>, style array<double>>"
)


@dataclass(frozen=True)
class Features:
    """Features for a batch of texts: a sparse document-term matrix and a dense matrix of style features."""

    rows: np.ndarray
    words: np.ndarray
    strengths: np.ndarray
    style: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> "Features":
        """Extract features. Term counts are not length-normalized, so long texts don't dilute abusive content."""
        words = Words.normalized(texts)
        term_ids = (
            pc.index_in(words.hashes.view(np.int64), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        keys = np.sort((words.owners << 32 | term_ids)[term_ids >= 0])
        offsets = group_offsets(keys)
        keys = keys[offsets[:-1]]
        return cls(
            keys >> 32,
            keys & 0xFFFFFFFF,
            np.log2(1 + np.diff(offsets)),
            _style_features(texts, words),
        )

    def logits(self, weights: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Compute each text's logit. ``weights`` holds the ``dense`` column weights, followed by one per word."""
        word_scores = weights[dense.shape[1] + self.words] * self.strengths
        return dense @ weights[: dense.shape[1]] + np.bincount(
            self.rows, word_scores, len(dense)
        )

    def dense(self, previous_probs: Sequence[np.ndarray]) -> np.ndarray:
        return np.column_stack([np.ones(len(self.style)), self.style, *previous_probs])


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: the hashes of all selected words, and the model weights for each category."""

    categories: tuple[str, ...]
    vocabulary: pa.Array
    weights: list[np.ndarray]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities. Null and blank texts score 0 in every category."""

        def predict(texts: pa.Array) -> pa.Array:
            features = Features.of(texts, self.vocabulary)
            probs = []
            for weights in self.weights:
                probs.append(_sigmoid(features.logits(weights, features.dense(probs))))
            non_blank = (
                pc.match_substring_regex(texts, r"\S")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            return pa.StructArray.from_arrays(
                [column * non_blank for column in probs], self.categories
            )

        return make_text_udf(
            predict,
            f"struct<{', '.join(f'`{name}` double' for name in self.categories)}>",
        )(text)


def build_training_examples(
    docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES
) -> DataFrame:
    """Label texts with ``CATEGORIES``, using at most ``most_examples`` rows of 0/1 ``quality`` and ``toxic`` labels.

    A text is spam if its ``quality`` is 0, and an insult if it is toxic and contains one of the ``INSULTS``.
    """
    sample = bounded_sample(
        labels.select("doc_id", "quality", "toxic").dropna(), "doc_id", most_examples
    )
    is_toxic = col("toxic") == 1
    is_insult = is_toxic & lower("text").rlike(rf"\b(?:{'|'.join(INSULTS)})s?\b")
    labelled = docs.select("doc_id", "text").join(broadcast_if_small(sample), "doc_id")
    return labelled.select(
        "text",
        (col("quality") == 0).alias("spam"),
        is_insult.alias("insult"),
        is_toxic.alias("toxic"),
    )


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    num_folds: int = NUM_FOLDS,
    most_examples: int = MOST_EXAMPLES,
) -> ClassifierChain:
    """Fit a chain on at most ``most_examples`` rows with a ``text`` and a 0/1 or boolean column for each category.

    Rows with a null in any of these columns are dropped. Texts are deduplicated, keeping the union of their labels.
    A category with no positive examples (every category, if the input is empty) gets probabilities near 0.
    """
    configure_arrow_batch_size(examples.sparkSession)
    merged_labels = array(*[F.max(col(name).cast("int")) for name in categories]).alias(
        "labels"
    )
    with scratch_tables(examples.sparkSession) as persist:
        sample = persist(
            examples.select("text", *categories)
            .dropna()
            .groupBy("text")
            .agg(merged_labels)
        )
        if sample.count() > most_examples:
            sample = persist(
                bounded_sample(sample, "text", most_examples).repartition("text")
            )
        sample = sample.withColumn("fold", pmod(xxhash64("text"), lit(num_folds)))
        vocabulary, word_masks = _select_vocabulary(sample, len(categories), num_folds)
        features, label_matrix, fold_ids = _collect_features(
            sample, vocabulary, len(categories)
        )
    weights, oof_probs = [], []
    for category, labels in enumerate(label_matrix.T):
        dense = features.dense(oof_probs)
        weights.append(
            _fit_logistic(
                features,
                dense,
                labels,
                fold_ids >= 0,
                word_masks[:, num_folds, category],
            )
        )
        if len(weights) < len(categories):
            oof_probs.append(
                _predict_out_of_fold(
                    features,
                    dense,
                    labels,
                    fold_ids,
                    word_masks[:, :num_folds, category],
                )
            )
    return ClassifierChain(tuple(categories), vocabulary, weights)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``rejected`` flag and one ``p_<category>`` column per category for every row.

    A document is rejected if the last category's probability reaches ``threshold``; a null or empty text never is.
    Each row is scored independently on its full text, regardless of its id. Other columns are ignored, and empty
    input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    scored = docs.select("doc_id", chain.probabilities("text").alias("p"))
    prob_cols = [col("p")[name].alias(f"p_{name}") for name in chain.categories]
    return scored.select(
        "doc_id",
        (col("p")[chain.categories[-1]] >= threshold).alias("rejected"),
        *prob_cols,
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would reject, preserving all columns."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(chain.probabilities("text")[chain.categories[-1]] < threshold)


def _select_vocabulary(
    sample: DataFrame, num_categories: int, num_folds: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the selected word hashes and a selection mask indexed by word, held-out fold and category.

    The last index on the fold axis is the selection on the full sample.
    """
    indicators = [
        lit(1),
        *(col("labels")[category] for category in range(num_categories)),
    ]
    count_exprs = [
        count_if((col("fold") == fold) & (indicator == 1))
        for fold in range(num_folds)
        for indicator in indicators
    ]
    counts = array(*count_exprs).alias("counts")
    totals = np.reshape(sample.agg(counts).first().counts, (1, num_folds, -1))
    tokenized = sample.select(
        "fold",
        "labels",
        make_text_udf(_distinct_words, "array<bigint>")("text").alias("words"),
    )
    word_counts = (
        tokenized.select("fold", "labels", explode("words").alias("word"))
        .groupBy("word")
        .agg(counts)
    )
    selected = word_counts.mapInArrow(
        partial(_filter_significant_words, totals=totals),
        "word bigint, marks array<boolean>",
    )
    selected = selected.toArrow().sort_by("word")
    word_masks = (
        selected["marks"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    return selected["word"].combine_chunks(), word_masks.reshape(
        -1, num_folds + 1, num_categories
    )


def _filter_significant_words(
    batches: Iterator[pa.RecordBatch], totals: np.ndarray
) -> Iterator[pa.RecordBatch]:
    def leave_one_fold_out_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        overall = counts.sum(axis=1, keepdims=True)
        counts = np.concatenate([overall - counts, overall], axis=1)
        return counts[..., 1:], counts[..., :1] - counts[..., 1:]

    def log_likelihood(pos: np.ndarray, neg: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(pos + neg, 1))
            for count in (pos, neg)
        )

    total_pos, total_neg = leave_one_fold_out_counts(totals)
    for batch in batches:
        pos, neg = leave_one_fold_out_counts(
            batch["counts"].flatten().to_numpy().reshape(-1, *totals.shape[1:])
        )
        gain = (
            log_likelihood(pos, neg)
            + log_likelihood(total_pos - pos, total_neg - neg)
            - log_likelihood(total_pos, total_neg)
        )
        word_masks = (2 * gain >= _MIN_G_STATISTIC) & (
            pos * total_neg >= _MIN_ODDS_RATIO * neg * total_pos
        )
        mask_lists = to_list_array(
            word_masks.ravel(), np.arange(len(word_masks) + 1) * total_pos.size
        )
        yield pa.record_batch({"word": batch["word"], "marks": mask_lists}).filter(
            word_masks.any(axis=(1, 2))
        )


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = Words.normalized(texts)
    pairs = pa.table({"text": words.owners, "word": words.hashes.view(np.int64)})
    pairs = (
        pairs.group_by(["text", "word"], use_threads=False)
        .aggregate([])
        .sort_by("text")
    )
    return to_list_array(
        pairs["word"].combine_chunks(),
        sizes_to_offsets(np.bincount(pairs["text"].to_numpy(), minlength=len(texts))),
    )


def _collect_features(sample: DataFrame, vocabulary: pa.Array, num_categories: int):
    """Collect the bounded sample's features, labels and fold ids, in an order independent of its partitioning."""

    def featurize(texts: pa.Array) -> pa.Array:
        features = Features.of(texts, vocabulary)
        offsets = sizes_to_offsets(np.bincount(features.rows, minlength=len(texts)))
        style = to_list_array(
            features.style.ravel(), np.arange(len(texts) + 1) * _NUM_STYLE_FEATURES
        )
        arrays = [
            to_list_array(features.words, offsets),
            to_list_array(features.strengths, offsets),
            style,
        ]
        return pa.StructArray.from_arrays(arrays, ["words", "strengths", "style"])

    featurized = sample.withColumn(
        "features", make_text_udf(featurize, _FEATURES_SCHEMA)("text")
    )
    table = (
        featurized.select(xxhash64("text").alias("key"), "fold", "labels", "features.*")
        .toArrow()
        .sort_by("key")
    )
    flat = {
        name: pc.list_flatten(table[name]).to_numpy()
        for name in ("words", "strengths", "style", "labels")
    }
    rows = np.repeat(
        np.arange(len(table)),
        np.diff(flatten_list_array(table["words"].combine_chunks())[1]),
    )
    features = Features(
        rows,
        flat["words"],
        flat["strengths"],
        flat["style"].reshape(-1, _NUM_STYLE_FEATURES),
    )
    return (
        features,
        flat["labels"].reshape(-1, num_categories),
        table["fold"].to_numpy(),
    )


def _predict_out_of_fold(
    features: Features,
    dense: np.ndarray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    word_masks: np.ndarray,
) -> np.ndarray:
    """Predict each example's probability with its fold held out of both feature selection and training."""
    logits = np.zeros(len(labels))
    for fold, word_mask in enumerate(word_masks.T):
        weights = _fit_logistic(features, dense, labels, fold_ids != fold, word_mask)
        logits[fold_ids == fold] = features.logits(weights, dense)[fold_ids == fold]
    return _sigmoid(logits)


def _fit_logistic(
    features: Features,
    dense: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    word_mask: np.ndarray,
) -> np.ndarray:
    """Fit L2-regularized logistic regression on the ``train_mask`` rows. Words outside ``word_mask`` get weight 0."""
    trainable = np.append(np.ones(dense.shape[1]), word_mask)
    # With little training data, regularize towards the negative class rather than a probability of 0.5.
    prior = np.append(-5.0, np.zeros(len(trainable) - 1))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.logits(prior + weights, dense)
        errors = (_sigmoid(logits) - labels) * train_mask
        word_gradient = np.bincount(
            features.words, errors[features.rows] * features.strengths, len(word_mask)
        )
        loss = (
            np.sum((np.logaddexp(0, logits) - labels * logits) * train_mask)
            + _L2_PENALTY / 2 * weights @ weights
        )
        return (
            loss,
            np.append(errors @ dense, word_gradient) * trainable
            + _L2_PENALTY * weights,
        )

    return prior + minimize(objective, len(trainable), iterations=150, tolerance=1e-5)


def _style_features(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute the per-word rates of uppercase letters, symbols and consecutively repeated words."""
    raw = Words(texts)
    style_counts = [
        np.diff(
            np.searchsorted(
                np.flatnonzero(np.frombuffer(raw.data.translate(table), bool)),
                raw.offsets,
            )
        )
        for table in (_UPPERCASE_TABLE, _SYMBOL_TABLE)
    ]
    repeats = np.flatnonzero(
        (words.hashes[1:] == words.hashes[:-1])
        & (words.owners[1:] == words.owners[:-1])
    )
    style_counts.append(np.bincount(words.owners[repeats], minlength=len(texts)))
    return np.minimum(np.column_stack(style_counts) / (words.counts[:, None] + 5), 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
