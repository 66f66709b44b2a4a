"""Word and character features, sliding windows and training for the toxicity model.

Labels are per document, but toxicity is often confined to a few words of a long text. A document
is therefore scored by its highest-scoring window, and the network trains on that window of each
toxic text. An untrained network cannot identify it, so training starts with a warm-up on *cues*:
words, character n-grams and word bigrams that are significantly overrepresented in toxic documents.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellweave.llm import recurrent
from cellweave.llm.arrays import (
    distinct,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    run_start_mask,
    mix64,
)
from cellweave.llm.recurrent import PADDING
from cellweave.llm.training import Adam, Weights, fit_platt_scaling, sigmoid
from cellweave.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    sliding_uint64_view,
    hash_strings,
    split_words,
    texts_to_bytes,
)

WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_WORD_WIDTH, _GRAM_WIDTH, _HIDDEN_UNITS = 8, 4, 12
_GRAM_BYTES, _GRAM_BUCKETS = 6, 1 << 15
_MAX_VOCAB_SIZE = 8192
_WINDOW_BATCH_SIZE = 512
_WARM_UP_ROUNDS = 3
_ROUNDS = 5
_STEPS_PER_ROUND = 80
_WINDOWS_PER_CLASS = 48
# Benign words share n-grams with cues, so n-grams use a lower learning rate than whole words.
_RATE, _GRAM_RATE, _DECAY = 0.02, 0.01, 0.02
_NUM_HARD_NEGATIVES = 300
_CALIBRATION_FOLDS = 4
_CUE_ROUNDS, _LEAST_LEAN = 6, 8


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights, hashes of the in-vocabulary words, and the calibration scale and bias."""

    weights: Weights
    known_words: np.ndarray
    calibration: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and the index of the first word of its top-scoring window.

        A text with no words gets a score of 0 and an index of -1.
        """
        words = split_words(texts, ALPHANUMERIC)
        tokens, rows, starts = build_sliding_windows(words)
        logits = _compute_window_logits(
            self.weights, _Spelling.of(words, self.known_words), tokens
        )
        top_idx, (scale, bias) = _argmax_window_per_row(logits, rows), self.calibration
        scores = np.zeros(len(texts))
        top_starts = np.full(len(texts), -1)
        scores[rows[top_idx]] = sigmoid(scale * logits[top_idx] + bias)
        top_starts[rows[top_idx]] = starts[top_idx]
        return scores, top_starts


def build_sliding_windows(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens, text indices and start offsets of overlapping windows over all words."""
    max_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
    window_counts = (words.counts > 0) - (-max_starts // WINDOW_STRIDE)
    rows = lengths_to_parent_indices(window_counts)
    starts = np.minimum(WINDOW_STRIDE * ranges(0, window_counts), max_starts[rows])
    positions = words.bounds[rows] + starts + np.arange(WINDOW_WORDS)[:, None]
    in_bounds = positions < words.bounds[rows + 1]
    return np.where(in_bounds, words.ids[positions * in_bounds], PADDING), rows, starts


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    prevalence: float | None = None,
    seed: int = 0,
) -> ToxicityModel | None:
    """Train a model on labelled texts, or return None unless both classes contain words.

    ``prevalence`` is the true fraction of toxic documents, for samples that do not preserve it.
    """
    words = split_words(texts, ALPHANUMERIC)
    rng = np.random.default_rng(seed)
    tokens, rows, starts = build_sliding_windows(words)
    if is_toxic[rows].all() or not is_toxic[rows].any():
        return None
    # Hold out some clean texts so that calibration reflects false positives on unseen data.
    is_holdout = np.zeros(len(is_toxic), bool)
    is_holdout[distinct(rows[~is_toxic[rows]])[1::_CALIBRATION_FOLDS]] = True
    cue_mask, known_words = _find_toxic_cues(words, is_toxic)
    features = _Spelling.of(words, known_words)
    weights = recurrent.init_weights(rng, _WORD_WIDTH + _GRAM_WIDTH, _HIDDEN_UNITS)
    weights["words"] = np.zeros((len(known_words) + 1, _WORD_WIDTH), np.float32)
    weights["grams"] = np.zeros((_GRAM_BUCKETS, _GRAM_WIDTH), np.float32)

    positions = words.bounds[rows] + starts + np.arange(WINDOW_WORDS)[:, None]
    windows = _Windows(
        tokens, cue_mask.take(positions, mode="clip") & (tokens != PADDING), rows
    )
    _train(
        weights,
        features,
        windows.take(is_toxic[rows]),
        windows.take(~(is_toxic | is_holdout)[rows]),
        rng,
    )

    calibration_mask = (is_toxic | is_holdout | ~is_holdout.any())[rows]
    logits = _compute_window_logits(weights, features, tokens[:, calibration_mask])
    rows = rows[calibration_mask]
    top_idx = _argmax_window_per_row(logits, rows)
    labels = is_toxic[rows[top_idx]]
    calibration = fit_platt_scaling(logits[top_idx], labels)
    priors = np.array([labels.mean(), prevalence or is_toxic.mean()])
    calibration[-1] += np.diff(np.log(priors / (1 - priors)))[0]
    return ToxicityModel(weights, known_words, calibration)


class _Windows(NamedTuple):
    """Tokens and their cue mask, both shaped (steps, windows), and each window's text index."""

    tokens: np.ndarray
    cued: np.ndarray
    rows: np.ndarray

    def take(self, selection: np.ndarray) -> "_Windows":
        return _Windows(
            self.tokens[:, selection], self.cued[:, selection], self.rows[selection]
        )


def _train(
    weights: Weights,
    features: "_Spelling",
    toxic: _Windows,
    clean: _Windows,
    rng: np.random.Generator,
) -> None:
    """Train on cue or top-scoring windows of toxic texts, hard negatives and random negatives."""
    optimiser, ngram_optimiser = (
        Adam(weights, lr, _DECAY) for lr in (_RATE, _GRAM_RATE)
    )
    labels = np.repeat(np.float32([1, 0, 0]), _WINDOWS_PER_CLASS)
    hard_negatives = clean
    cue_windows = toxic.take(toxic.cued.any(axis=0))
    total_steps = _ROUNDS * _STEPS_PER_ROUND

    def sample(pool: _Windows) -> _Windows:
        return pool.take(rng.integers(len(pool.rows), size=_WINDOWS_PER_CLASS))

    def augment(batch: _Windows) -> np.ndarray:
        """Randomly replace non-cue tokens with clean ones so warm-up does not overfit context."""
        replacements = sample(clean).tokens
        swap_prob = np.sqrt(rng.random(_WINDOWS_PER_CLASS))
        swap_mask = (
            (rng.random(replacements.shape) < swap_prob)
            & ~batch.cued
            & (replacements != PADDING)
        )
        return np.where(swap_mask, replacements, batch.tokens)

    for step in range(total_steps):
        warming_up = step < _WARM_UP_ROUNDS * _STEPS_PER_ROUND
        if step and step % _STEPS_PER_ROUND == 0:
            clean_logits = _compute_window_logits(weights, features, clean.tokens)
            hard_negatives = clean.take(np.argsort(-clean_logits)[:_NUM_HARD_NEGATIVES])
            toxic_logits = _compute_window_logits(weights, features, toxic.tokens)
            top_windows = toxic.take(_argmax_window_per_row(toxic_logits, toxic.rows))
        if warming_up and len(cue_windows.rows):
            one_per_text = cue_windows.take(
                _argmax_window_per_row(
                    rng.random(len(cue_windows.rows)), cue_windows.rows
                )
            )
            batch = [augment(sample(one_per_text)), augment(sample(hard_negatives))]
        else:
            batch = [
                sample(toxic if warming_up else top_windows).tokens,
                sample(hard_negatives).tokens,
            ]
        gradients = _compute_gradients(
            weights, features, np.hstack([*batch, sample(clean).tokens]), labels
        )
        lr_scale = min(1, 2 - 2 * step / total_steps)
        ngram_optimiser.step({"grams": gradients.pop("grams")}, lr_scale)
        optimiser.step(gradients, lr_scale)


def _argmax_window_per_row(logits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.lexsort([-logits, rows])[run_start_mask(rows)]


@dataclass(frozen=True)
class _Spelling:
    """Each word's indices into the word and character n-gram embedding tables."""

    rows: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, known_words: np.ndarray) -> "_Spelling":
        embedding_rows = pc.index_in(
            hash_strings(words.vocabulary), pa.array(known_words)
        )
        ngram_hashes, offsets = _hash_char_ngrams(words.vocabulary)
        buckets = (ngram_hashes % _GRAM_BUCKETS).astype(np.int64)
        return cls(
            embedding_rows.fill_null(len(known_words)).to_numpy(), buckets, offsets
        )

    def take(self, word_ids: np.ndarray) -> "_Spelling":
        ngram_counts = self.bounds[word_ids + 1] - self.bounds[word_ids]
        buckets = self.grams[ranges(self.bounds[word_ids], ngram_counts)]
        return _Spelling(self.rows[word_ids], buckets, lengths_to_offsets(ngram_counts))

    def vectors(self, weights: Weights) -> np.ndarray:
        sums = [
            np.add.reduceat(column[self.grams], self.bounds[:-1])
            for column in weights["grams"].T
        ]
        means = np.column_stack(sums) / np.diff(self.bounds).astype(np.float32)[:, None]
        return np.hstack([weights["words"].take(self.rows, 0), means])


def _hash_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's byte n-gram hashes and their offsets. A short word is a single n-gram."""
    data, offsets = texts_to_bytes(vocabulary)
    ngram_lengths = np.minimum(np.diff(offsets), _GRAM_BYTES)
    ngram_counts = np.diff(offsets) - ngram_lengths + 1
    unused_bits = np.repeat(64 - 8 * ngram_lengths, ngram_counts).astype(np.uint64)
    ngrams = (
        sliding_uint64_view(data)[ranges(offsets[:-1], ngram_counts)] << unused_bits
    )
    return mix64(ngrams), lengths_to_offsets(ngram_counts)


def _compute_window_logits(
    weights: Weights, features: _Spelling, tokens: np.ndarray
) -> np.ndarray:
    gate_inputs = recurrent.compute_gate_inputs(weights, features.vectors(weights))
    logits = np.zeros(tokens.shape[1])
    for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
        batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
        logits[batch_slice] = recurrent.forward(
            weights, gate_inputs, tokens[:, batch_slice]
        )
    return logits


def _compute_gradients(
    weights: Weights, features: _Spelling, tokens: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the windows."""
    unique_ids = distinct(tokens[tokens != PADDING])
    tokens = np.where(tokens == PADDING, PADDING, np.searchsorted(unique_ids, tokens))
    features = features.take(unique_ids)
    cache = recurrent.ForwardCache()
    embeddings = features.vectors(weights)
    ngram_counts = np.diff(features.bounds)
    logits = recurrent.forward(
        weights, recurrent.compute_gate_inputs(weights, embeddings), tokens, cache
    )
    grad_logits = (sigmoid(logits) - labels) / len(labels)
    gradients, grad_embeddings = recurrent.backward(
        weights, embeddings, tokens, cache, grad_logits
    )
    grad_words, grad_means = np.hsplit(grad_embeddings, [_WORD_WIDTH])
    grad_ngrams = np.repeat(
        grad_means / ngram_counts[:, None].astype(np.float32), ngram_counts, axis=0
    )
    gradients["words"] = recurrent.scatter_add_rows(
        features.rows, grad_words, len(weights["words"])
    )
    gradients["grams"] = recurrent.scatter_add_rows(
        features.grams, grad_ngrams, _GRAM_BUCKETS
    )
    return gradients


def _find_toxic_cues(
    words: TokenizedTexts, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a per-token cue mask and the hashes of the cue words and most frequent words."""
    vocab_size = len(words.vocabulary)
    rows, word_ids = np.divmod(
        distinct(lengths_to_parent_indices(words.counts) * vocab_size + words.ids),
        vocab_size,
    )
    # Each round excludes the toxic texts explained by the strongest cues. This lowers the toxic
    # base rate, so cues of small groups, such as a minority language, also become significant.
    cue_scores = np.zeros(vocab_size)
    is_active = np.ones(len(is_toxic), bool)
    for _ in range(_CUE_ROUNDS):
        round_scores = _compute_feature_significance(
            rows, word_ids, vocab_size, is_toxic, is_active
        )
        cue_scores = np.maximum(cue_scores, round_scores)
        explained_rows = rows[round_scores[word_ids] > round_scores.max() / 2]
        is_active[explained_rows[is_toxic[explained_rows]]] = False

    # Score character n-grams only on the texts that whole-word cues leave unexplained.
    ngram_hashes, ngram_offsets = _hash_char_ngrams(words.vocabulary)
    ngram_ids = np.unique(ngram_hashes, return_inverse=True)[1]
    ngram_counts = np.diff(ngram_offsets)[word_ids] * is_active[rows]
    feature_ids = (
        np.repeat(rows, ngram_counts) * len(ngram_ids)
        + ngram_ids[ranges(ngram_offsets[word_ids], ngram_counts)]
    )
    feature_rows, feature_ids = np.divmod(distinct(feature_ids), len(ngram_ids))
    ngram_scores = _compute_feature_significance(
        feature_rows, feature_ids, len(ngram_ids), is_toxic, is_active
    )
    cue_scores = np.maximum(
        cue_scores, np.maximum.reduceat(ngram_scores[ngram_ids], ngram_offsets[:-1])
    )

    # Score word bigrams on the same texts, since their words may be benign individually.
    token_rows = lengths_to_parent_indices(words.counts)
    cue_mask = cue_scores[words.ids] > 0
    bigram_starts = np.flatnonzero(
        (token_rows[:-1] == token_rows[1:]) & is_active[token_rows[1:]]
    )
    bigram_keys = (
        words.ids[bigram_starts].astype(np.int64) * vocab_size
        + words.ids[bigram_starts + 1]
    )
    bigram_ids = np.unique(bigram_keys, return_inverse=True)[1]
    feature_rows, feature_ids = np.divmod(
        distinct(token_rows[bigram_starts] * len(bigram_ids) + bigram_ids),
        max(len(bigram_ids), 1),
    )
    cue_starts = bigram_starts[
        _compute_feature_significance(
            feature_rows, feature_ids, len(bigram_ids), is_toxic, is_active
        )[bigram_ids]
        > 0
    ]
    cue_mask[cue_starts] = cue_mask[cue_starts + 1] = True

    is_cue_word = np.bincount(words.ids[cue_mask], minlength=vocab_size) > 0
    ranked_ids = np.lexsort(
        [-np.bincount(word_ids, minlength=vocab_size), -cue_scores, ~is_cue_word]
    )
    return cue_mask, hash_strings(words.vocabulary)[ranked_ids[:_MAX_VOCAB_SIZE]]


def _compute_feature_significance(
    rows: np.ndarray,
    feature_ids: np.ndarray,
    num_features: int,
    is_toxic: np.ndarray,
    is_active: np.ndarray,
) -> np.ndarray:
    """Score how far each feature's association with toxic rows exceeds the best expected by chance.

    The statistic is the log-likelihood ratio of per-class occurrence rates against a pooled rate.
    """
    class_masks = np.stack([is_active & ~is_toxic, is_active & is_toxic])
    doc_counts = np.stack(
        [
            np.bincount(feature_ids[mask[rows]], minlength=num_features)
            for mask in class_masks
        ]
    )
    class_sizes = class_masks.sum(axis=1, keepdims=True)

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        outcomes = np.stack([successes, trials - successes])
        return (outcomes * np.log(np.maximum(outcomes, 1) / np.maximum(trials, 1))).sum(
            axis=0
        )

    llr = log_likelihood(doc_counts, class_sizes).sum(axis=0) - log_likelihood(
        doc_counts.sum(axis=0), class_sizes.sum()
    )
    is_overrepresented = (
        doc_counts[1] * class_sizes[0] > _LEAST_LEAN * doc_counts[0] * class_sizes[1]
    )
    return (
        np.maximum(llr - np.log(1 + np.count_nonzero(doc_counts.sum(axis=0) > 1)), 0)
        * is_overrepresented
    )
