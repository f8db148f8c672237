"""Re-Pair grammar compression of a sequence of token ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are iteratively replaced with new symbols. Each pass replaces
many pairs at once; when two overlap, the more frequent one takes precedence.
"""

from typing import NamedTuple

import numpy as np

from lotledger.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    find_run_starts,
    value_counts,
)

# Storing a rule costs as much as four symbols, so it must be used more than four times.
MIN_PAIR_FREQUENCY = 6
# Stop once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.005

_RULES_PER_PASS = 2**14
_SLOT_BITS = 18


class Grammar(NamedTuple):
    """A Re-Pair grammar. Symbols below ``len(alphabet)`` map to token ids, the rest to rules."""

    alphabet: np.ndarray
    # The two symbols each rule expands to, both smaller than the rule's own symbol.
    rules: np.ndarray
    # The number of token ids each symbol expands to.
    lengths: np.ndarray


def choose_symbol_dtype(alphabet_size: int) -> np.dtype:
    """Return uint16, or uint32 if uint16 would leave too few symbols for rules."""
    return np.dtype("<u2" if alphabet_size <= 2**16 - _RULES_PER_PASS else "<u4")


def compress(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress token ids into a grammar and a symbol sequence that expands back to them."""
    alphabet, sequence = _factorize(ids)
    dtype = choose_symbol_dtype(len(alphabet))
    sequence = sequence.astype(dtype)
    rules = np.empty((0, 2), dtype)
    lengths = np.ones(len(alphabet), np.uint32)
    while len(sequence) > MIN_PAIR_FREQUENCY and (
        n_free_symbols := np.iinfo(dtype).max + 1 - len(lengths)
    ):
        prev_length = len(sequence)
        new_rules, sequence = _replace_frequent_pairs(
            sequence, len(lengths), min(n_free_symbols, _RULES_PER_PASS)
        )
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
        )
        if prev_length - len(sequence) < MIN_GAIN * prev_length:
            break
    return Grammar(alphabet.astype(np.uint32), rules, lengths), sequence


def expand_symbols(grammar: Grammar, sequence: np.ndarray) -> np.ndarray:
    """Expand a symbol sequence into token ids. Each distinct symbol is expanded once."""
    symbols, inverse = _factorize(sequence)
    lengths = grammar.lengths[symbols]
    ids = np.empty(lengths.sum(), np.uint32)
    offsets = counts_to_offsets(lengths)[:-1]
    while len(symbols):
        is_terminal = symbols < len(grammar.alphabet)
        ids[offsets[is_terminal]] = grammar.alphabet[symbols[is_terminal]]
        left, right = grammar.rules[symbols[~is_terminal] - len(grammar.alphabet)].T
        symbols = np.concatenate([left, right])
        offsets = np.concatenate(
            [offsets[~is_terminal], offsets[~is_terminal] + grammar.lengths[left]]
        )
    return to_list_array(ids, lengths).take(inverse).flatten().to_numpy()


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    if values.max(initial=0) >= len(values):
        return np.unique(values, return_inverse=True)
    present = np.zeros(int(values.max()) + 1, bool)
    present[values] = True
    return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1)[values]


def _replace_frequent_pairs(
    sequence: np.ndarray, first_symbol: int, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace up to ``max_pairs`` of the most frequent pairs. Return the new rules and sequence."""
    bits = 8 * sequence.itemsize
    pairs = sequence[1:].astype(f"<u{2 * sequence.itemsize}")
    pairs <<= bits
    pairs |= sequence[:-1]
    frequent_pairs = _find_frequent_pairs(pairs, max_pairs)
    ranks = _rank_pairs(pairs, frequent_pairs, first_symbol)
    positions = _select_non_overlapping_pairs(ranks)
    pair_ids = ranks[positions].astype(np.intp) - 1

    meets_threshold = (
        np.bincount(pair_ids, minlength=len(frequent_pairs)) >= MIN_PAIR_FREQUENCY
    )
    symbols = (first_symbol - 1 + np.cumsum(meets_threshold)).astype(sequence.dtype)
    positions = positions[meets_threshold[pair_ids]]
    pair_ids = pair_ids[meets_threshold[pair_ids]]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    sequence[positions] = symbols[pair_ids]
    return frequent_pairs[meets_threshold].view(sequence.dtype).reshape(
        -1, 2
    ), sequence.compress(keep_mask)


def _find_frequent_pairs(pairs: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return up to ``max_pairs`` top pairs that meet ``MIN_PAIR_FREQUENCY``, most frequent last."""
    sorted_pairs = np.sort(pairs)
    lag = MIN_PAIR_FREQUENCY - 1
    sorted_pairs = sorted_pairs[lag:][sorted_pairs[lag:] == sorted_pairs[:-lag]]
    starts = find_run_starts(sorted_pairs)
    frequency_order = np.argsort(
        np.diff(starts, append=len(sorted_pairs)), kind="stable"
    )
    return sorted_pairs[starts[frequency_order[-max_pairs:]]]


def _rank_pairs(pairs: np.ndarray, frequent_pairs: np.ndarray, seed: int) -> np.ndarray:
    """Return each pair's 1-based index in ``frequent_pairs``, or 0 if it is absent.

    On a hash collision, the less frequent pairs get rank 0 and are deferred to the next pass.
    """
    bits = 8 * pairs.itemsize
    multiplier = np.random.default_rng(seed).integers(2**bits, dtype=pairs.dtype) | 1
    hash_table = np.zeros(2**_SLOT_BITS, np.uint16)
    frequent_ranks = np.arange(1, len(frequent_pairs) + 1, dtype=np.uint16)
    np.maximum.at(
        hash_table, frequent_pairs * multiplier >> bits - _SLOT_BITS, frequent_ranks
    )
    slots = pairs * multiplier
    slots >>= bits - _SLOT_BITS
    ranks = hash_table[slots]
    ranks *= np.insert(frequent_pairs, 0, 0)[ranks] == pairs
    return ranks


def _select_non_overlapping_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return the positions of pairs that outrank both of their overlapping neighbours."""
    is_selected = ranks > 0
    # In a run of one symbol all pairs are equal, so every second pair can be replaced.
    tie_positions = np.flatnonzero((ranks[1:] == ranks[:-1]) & is_selected[1:]) + 1
    run_keys, run_lengths = value_counts(tie_positions - np.arange(len(tie_positions)))
    run_starts = np.repeat(run_keys + counts_to_offsets(run_lengths)[:-1], run_lengths)
    is_selected[1:] &= ranks[1:] > ranks[:-1]
    is_selected[tie_positions] = (tie_positions - run_starts) % 2 == 1
    is_selected[:-1] &= ranks[:-1] >= ranks[1:]
    return np.flatnonzero(is_selected)
