"""Voters: lexicon and regex labelling functions that produce noisy toxicity labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from kithgraph.llm import arrays
from kithgraph.llm.words import ALPHANUMERIC_MASK, TokenizedTexts, hash_spans

# A term is a whole word or a stem: a byte prefix that the word's inflected forms share.
STEM_BYTES = range(4, 10)
# Each term in a text yields a signal: the term's hash with the low bit cleared. A term that occurs
# twice within 200 consecutive words also yields a high-density signal, with the low bit set. The
# window slides over the whole text, so a passage keeps its signals however much text surrounds it.
HIGH_DENSITY_FLAG = 1
_DENSITY_WINDOW = 200


@dataclass(frozen=True)
class Voter:
    """Fires on a text that has `least` or more of the signals in `signs`, or matches `pattern`."""

    name: str
    signs: tuple[int, ...] = ()
    least: int = 1
    pattern: str | None = None
    argues_for: int = 1


def lexicon_voter(name: str, words: str, least: int = 1, argues_for: int = 1) -> Voter:
    """Build a voter that matches the whole words listed in `words`."""
    hashes = (
        TokenizedTexts.of(pa.array([words]), ALPHANUMERIC_MASK).hashes().view(np.int64)
    )
    return Voter(
        name,
        tuple((hashes & ~HIGH_DENSITY_FLAG).tolist()),
        least,
        argues_for=argues_for,
    )


# Common English abuse, by category. Lexicons for other languages are mined from labelled documents.
_NAME_CALLING_WORDS = "idiot idiots moron morons imbecile cretin dimwit halfwit loser losers jerk fool clown"
_CONTEMPT_WORDS = "stupid dumb pathetic worthless useless disgusting brainless despicable repulsive ugly"
_DEHUMANISING_WORDS = (
    "scum scumbag trash garbage vermin filth parasite parasites subhuman degenerate"
)
_PROFANITY_WORDS = (
    "fuck fucking fucker shit bullshit asshole bitch bastard crap dickhead"
)
_COURTESY_WORDS = "please thanks thank appreciate grateful kindly regards sorry welcome"
_INSULT_PATTERN = "|".join(
    f"{_NAME_CALLING_WORDS} {_CONTEMPT_WORDS} {_DEHUMANISING_WORDS}".split()
)

STANDARD_VOTERS = (
    lexicon_voter("name calling", _NAME_CALLING_WORDS),
    lexicon_voter("scorn", _CONTEMPT_WORDS),
    lexicon_voter("dehumanising", _DEHUMANISING_WORDS),
    lexicon_voter("swearing", _PROFANITY_WORDS),
    lexicon_voter(
        "piled-up abuse",
        f"{_NAME_CALLING_WORDS} {_CONTEMPT_WORDS} {_DEHUMANISING_WORDS} {_PROFANITY_WORDS}",
        least=2,
    ),
    lexicon_voter("courtesy", _COURTESY_WORDS, least=2, argues_for=0),
    Voter(
        "direct insult",
        pattern=rf"(?i)\byou(?:'re| are)? (?:\w+ ){{0,2}}(?:{_INSULT_PATTERN})\b",
    ),
    Voter(
        "threat",
        pattern=r"(?i)\b(?:i|we)(?:'ll| will) (?:kill|hurt|destroy|beat) you\b",
    ),
    Voter(
        "hatred",
        pattern=r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|i hate you)\b",
    ),
    Voter(
        "masked abuse",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|[i1]d[i1]0t|m0r[o0]n)",
    ),
)


def extract_signals(
    texts: pa.Array, vocabulary: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and signals, limited to `vocabulary` terms if given."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC_MASK)
    codes, word_hashes = pd.factorize(words.hashes())
    example_positions = np.empty(len(word_hashes), np.int64)
    example_positions[codes] = np.arange(len(codes))
    starts = words.starts[example_positions]
    lengths = words.lengths[example_positions]
    hashes = np.zeros((len(word_hashes), 1 + len(STEM_BYTES)), np.uint64)
    hashes[:, 0] = word_hashes
    for column, stem_length in enumerate(STEM_BYTES, 1):
        eligible = np.flatnonzero(lengths >= stem_length)
        stem_lengths = np.full(len(eligible), stem_length)
        hashes[eligible, column] = ~hash_spans(
            words.content, starts[eligible], stem_lengths
        )
    hashes = hashes.view(np.int64) & ~HIGH_DENSITY_FLAG
    terms = (
        pd.Index(pd.unique(hashes[hashes != 0])) if vocabulary is None else vocabulary
    )
    term_indices = terms.get_indexer(hashes.ravel()).reshape(hashes.shape)

    matched_positions = np.flatnonzero((term_indices >= 0).any(axis=1)[codes])
    term_indices = term_indices[codes[matched_positions]]
    occurrences = np.sort(
        (term_indices << 32 | matched_positions[:, None])[term_indices >= 0]
    )
    term_indices = occurrences >> 32
    positions = occurrences & 0xFFFFFFFF
    text_indices = arrays.parent_indices(words.counts)[positions]
    offsets = arrays.run_offsets(term_indices, text_indices)
    run_starts = offsets[:-1]
    repeats_in_window = np.diff(positions, prepend=0) < _DENSITY_WINDOW
    repeats_in_window[run_starts] = False
    text_indices = text_indices[run_starts]
    signals = terms.to_numpy()[term_indices[run_starts]]
    is_dense = arrays.segment_sums(repeats_in_window, offsets) > 0
    return (
        np.r_[text_indices, text_indices[is_dense]],
        np.r_[signals, signals[is_dense] | HIGH_DENSITY_FLAG],
    )


@dataclass(frozen=True)
class ExtractedFeatures:
    """The `votes` matrix of a batch, and its sparse features as (`texts`, `features`) index pairs."""

    votes: np.ndarray
    texts: np.ndarray
    features: np.ndarray


class VoterEnsemble:
    """Voters and the classifier's feature space: their signals, any extra signals, and patterns."""

    def __init__(self, voters: Sequence[Voter], extra_signals: Sequence[int] = ()):
        self.voters = list(voters)
        all_signals = [
            *extra_signals,
            *(signal for voter in voters for signal in voter.signs),
        ]
        self.signs = pd.Index(all_signals, dtype="int64").unique()
        self.feature_count = len(self.signs) + len(voters)

    def examine(self, texts: pa.Array) -> ExtractedFeatures:
        text_indices, signals = extract_signals(
            texts, pd.Index(self.signs.to_numpy() & ~HIGH_DENSITY_FLAG).unique()
        )
        feature_indices = self.signs.get_indexer(signals)
        packed_pairs = [(text_indices << 32 | feature_indices)[feature_indices >= 0]]
        votes = np.zeros((len(texts), len(self.voters)), bool)
        for voter_index, voter in enumerate(self.voters):
            if voter.pattern:
                votes[:, voter_index] = pc.match_substring_regex(
                    texts, voter.pattern
                ).fill_null(False)
                packed_pairs.append(
                    np.flatnonzero(votes[:, voter_index]) << 32
                    | len(self.signs) + voter_index
                )
            else:
                match_counts = np.bincount(
                    text_indices[np.isin(signals, voter.signs)], minlength=len(texts)
                )
                votes[:, voter_index] = match_counts >= voter.least
        sorted_pairs = np.sort(np.concatenate(packed_pairs))
        return ExtractedFeatures(votes, sorted_pairs >> 32, sorted_pairs & 0xFFFFFFFF)
