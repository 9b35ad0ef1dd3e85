"""A linear-chain conditional random field (CRF) for word-level language identification (King and Abney, NAACL 2013)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimstrata.llm.hashing import combine_hashes

_HASHED_FEATURES = 2**17
_LONGEST_NGRAM = 3
_LONGEST_AFFIX = 4
_LEXICON_WORDS = 1000

# Each training sequence concatenates a few spans, each sampled from text in a randomly chosen language.
_SEQUENCES_PER_STEP = 64
_SPANS_PER_SEQUENCE = 3
_LONGEST_SPAN = 32
_STEPS_PER_LANGUAGE = 60
_FEATURE_RATE = 0.2
_TRANSITION_RATE = 1.0


class Words(NamedTuple):
    """The tokens in a batch of texts that contain a letter, lowercased and stripped of all but letters and marks.

    Attributes:
        spellings: The vocabulary, which may contain a few duplicates after normalization.
        spelling, text, place: Parallel arrays holding each word's vocabulary index, the index of its text, and its
            position among all whitespace-delimited tokens in that text.
    """

    spellings: pa.Array
    spelling: np.ndarray
    text: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        encoded = tokens.flatten().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        text_ids = pc.list_parent_indices(tokens).to_numpy()
        has_letter = pc.match_substring_regex(encoded.dictionary, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        valid_idx = np.flatnonzero(has_letter[word_ids])
        vocab = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\p{L}\p{M}]+", ""
        )
        return cls(
            vocab,
            word_ids[valid_idx],
            text_ids[valid_idx],
            valid_idx - tokens.offsets.to_numpy()[text_ids[valid_idx]],
        )


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal label probabilities for each word and the expected count of each transition.

    `scores` has one row per word, with the sequences concatenated. Rows are packed in time-major order, longest
    sequence first, so that each step is vectorized across all sequences.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    position = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(position))])
    packed_idx = offsets[position] + np.repeat(rank, lengths)
    beliefs = np.empty_like(scores)
    beliefs[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    offsets = offsets.tolist()

    exp_transitions = np.exp(transitions)
    ones = np.ones((len(transitions), 1))
    for step in range(len(offsets) - 1):
        current = beliefs[offsets[step] : offsets[step + 1]]
        if step:
            current *= (
                beliefs[offsets[step - 1] : offsets[step - 1] + len(current)]
                @ exp_transitions
            )
        current /= current @ ones
    expected = np.zeros_like(exp_transitions)
    for step in range(len(offsets) - 2, 0, -1):
        current = beliefs[offsets[step] : offsets[step + 1]]
        previous = beliefs[offsets[step - 1] : offsets[step - 1] + len(current)]
        posterior_ratio = current / (previous @ exp_transitions)
        expected += previous.T @ posterior_ratio
        previous *= posterior_ratio @ exp_transitions.T
    return beliefs[packed_idx], expected * exp_transitions


class WordTagger:
    """A CRF tagger with weights for affix, character n-gram and lexicon features, and for language transitions."""

    def __init__(
        self, weights: np.ndarray, transitions: np.ndarray, lexicons: list[pa.Array]
    ) -> None:
        self.weights = weights
        self.transitions = transitions
        self.lexicons = lexicons

    @classmethod
    def fit(
        cls, words: Words, labels: np.ndarray, num_labels: int, seed: int = 0
    ) -> WordTagger:
        """Train with Adagrad on synthetic code-switched sequences. `words` and `labels` must be sorted by language."""
        offsets = np.searchsorted(labels, np.arange(num_labels + 1))
        lexicons = [
            _most_frequent_words(words.spellings.take(words.spelling[start:stop]))
            for start, stop in zip(offsets, offsets[1:])
        ]
        tagger = cls(
            np.zeros((num_labels, _HASHED_FEATURES + num_labels)),
            np.zeros((num_labels, num_labels)),
            lexicons,
        )
        rng = np.random.default_rng(seed)
        accumulators = [
            np.zeros_like(weights) for weights in (tagger.weights, tagger.transitions)
        ]
        for _ in range(_STEPS_PER_LANGUAGE * num_labels):
            sample_idx, lengths = _sample_code_switched_sequences(offsets, rng)
            unique_ids, word_ids = np.unique(
                words.spelling[sample_idx], return_inverse=True
            )
            tagger._learn(
                words.spellings.take(unique_ids),
                word_ids,
                labels[sample_idx],
                lengths,
                *accumulators,
            )
        return tagger

    def marginals(self, words: Words, num_texts: int) -> np.ndarray:
        """Return the marginal probability of each language for each word, conditioned on the word's full text."""
        scores = self._scores(self._features(words.spellings), len(words.spellings))
        return forward_backward(
            scores[words.spelling],
            np.bincount(words.text, minlength=num_texts),
            self.transitions,
        )[0]

    def _features(
        self, vocab: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse (word IDs, feature IDs, values) arrays for each feature family."""
        lengths = pc.utf8_length(vocab).to_numpy() + 2
        padded = "".join(f" {word} " for word in vocab.to_pylist())
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        ends = np.cumsum(lengths)
        length_norm = lengths**-0.5
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for width in range(1, _LONGEST_AFFIX + 2):
            hashes = combine_hashes(hashes[:-1], code_points[width - 1 :])
            feature_ids = hashes.view(np.int64) & (_HASHED_FEATURES - 1)
            if width <= _LONGEST_NGRAM:
                within_word = np.flatnonzero(
                    word_ids[: len(hashes)] == word_ids[width - 1 :]
                )
                yield word_ids[within_word], feature_ids[within_word], length_norm[
                    word_ids[within_word]
                ]
            if width > 1:
                eligible = np.flatnonzero(lengths >= width)
                for starts in (ends - lengths, ends - width):
                    yield eligible, _HASHED_FEATURES - 1 - feature_ids[
                        starts[eligible]
                    ], np.ones(len(eligible))
        for language, lexicon in enumerate(self.lexicons):
            in_lexicon = np.flatnonzero(
                pc.is_in(vocab, lexicon).to_numpy(zero_copy_only=False)
            )
            yield in_lexicon, np.full(
                len(in_lexicon), _HASHED_FEATURES + language
            ), np.ones(len(in_lexicon))

    def _scores(
        self,
        features: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        vocab_size: int,
    ) -> np.ndarray:
        scores = np.zeros((vocab_size, len(self.weights)))
        for word_ids, feature_ids, values in features:
            for language, weights in enumerate(self.weights):
                scores[:, language] += np.bincount(
                    word_ids, weights[feature_ids] * values, vocab_size
                )
        return scores

    def _learn(
        self,
        vocab: pa.Array,
        word_ids: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        weight_accumulator: np.ndarray,
        transition_accumulator: np.ndarray,
    ) -> None:
        """Take one Adagrad ascent step on the log-likelihood (gradient: observed minus expected feature counts)."""
        feature_word_ids, feature_ids, values = map(
            np.concatenate, zip(*self._features(vocab))
        )
        scores = self._scores([(feature_word_ids, feature_ids, values)], len(vocab))
        marginals, expected = forward_backward(
            scores[word_ids], lengths, self.transitions
        )
        active_features, inverse_idx = np.unique(feature_ids, return_inverse=True)
        for language, (weights, accumulator) in enumerate(
            zip(self.weights, weight_accumulator)
        ):
            word_residuals = np.bincount(
                word_ids, (labels == language) - marginals[:, language]
            )
            gradient = np.bincount(
                inverse_idx, word_residuals[feature_word_ids] * values
            )
            accumulator[active_features] += gradient**2
            weights[active_features] += (
                _FEATURE_RATE * gradient / np.sqrt(accumulator[active_features] + 1)
            )
        non_initial_idx = np.delete(
            np.arange(len(labels)), np.cumsum(lengths) - lengths
        )
        gradient = -expected
        np.add.at(gradient, (labels[non_initial_idx - 1], labels[non_initial_idx]), 1)
        transition_accumulator += gradient**2
        self.transitions += (
            _TRANSITION_RATE * gradient / np.sqrt(transition_accumulator + 1)
        )


def _most_frequent_words(words: pa.Array) -> pa.Array:
    """Return the most frequent words, excluding those that occur only once."""
    counts = pa.Table.from_struct_array(words.value_counts()).filter(
        pc.field("counts") > 1
    )
    ranked = counts.sort_by([("counts", "descending"), ("values", "ascending")])
    return pa.array(ranked["values"][:_LEXICON_WORDS].to_pylist(), pa.string())


def _sample_code_switched_sequences(
    offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample code-switched sequences and return their word indices and lengths. Languages are sampled uniformly."""
    languages = rng.integers(
        len(offsets) - 1, size=_SEQUENCES_PER_STEP * _SPANS_PER_SEQUENCE
    )
    starts = rng.integers(offsets[languages], offsets[languages + 1])
    span_lengths = np.minimum(
        rng.integers(1, _LONGEST_SPAN + 1, len(starts)), offsets[languages + 1] - starts
    )
    indices = np.arange(span_lengths.sum()) + np.repeat(
        starts - np.cumsum(span_lengths) + span_lengths, span_lengths
    )
    return indices, span_lengths.reshape(_SEQUENCES_PER_STEP, -1).sum(axis=1)
