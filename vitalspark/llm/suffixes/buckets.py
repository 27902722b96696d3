"""Q-gram bucketing and bucket-pointer refinement of text suffixes.

A *window* is a suffix truncated to the minimum duplicate length.
"""

from collections.abc import Iterator

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTES = 8
# Cap the number of windows per run, because the anchor never changes in periodic text.
_MAX_RUN_LENGTH = 1024
# Long texts are hashed in chunks of this many windows to bound memory usage.
_WINDOWS_PER_CHUNK = 2**17


def iter_anchor_runs(
    data: bytes, window_bytes: int, qgram_bytes: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Group the windows of a text into consecutive runs that share an initial bucket.

    A window's bucket key is its *anchor* (minimizer): the smallest hash among its q-grams of
    ``qgram_bytes`` bytes. As with bucketing by the first q-gram, equal windows get equal keys.
    Most adjacent windows also share an anchor, so they can be shuffled as a single run.

    Yields each run's anchor, start offset and window count, and whether the anchor occurs more
    than once in the chunk. A run can only contain duplicates of its own windows if it does.
    """
    for offset in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_CHUNK):
        chunk = data[offset : offset + _WINDOWS_PER_CHUNK + window_bytes - 1]
        anchors, starts, window_counts, anchor_recurs = _compute_chunk_runs(
            chunk, window_bytes, qgram_bytes
        )
        yield from zip(
            *(
                array.tolist()
                for array in (anchors, offset + starts, window_counts, anchor_recurs)
            )
        )


def compute_bucket_pointers(data: bytes, window_bytes: int) -> np.ndarray:
    """Return a pointer per suffix, equal exactly when the first ``window_bytes`` bytes match.

    Suffixes are initially bucketed by their leading bytes (Schürmann and Stoye, 2007). Buckets with
    multiple suffixes are then sorted by the pointers of the suffixes at later offsets. Each pass
    uses the pointers updated by the previous pass, so the depth grows geometrically.
    """
    size = len(data)
    pointer_bits = size.bit_length()
    depth = min(window_bytes, _WORD_BYTES)
    keys = _pack_prefix_bytes(data, depth)
    unresolved_suffixes = np.arange(len(keys))
    pointers = np.arange(size, dtype=np.uint64)
    while len(unresolved_suffixes):
        order = np.argsort(keys)
        keys = keys[order]
        suffixes = unresolved_suffixes[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        bounds = np.flatnonzero(is_boundary)
        pointers[suffixes] = np.repeat(suffixes[bounds[:-1]], np.diff(bounds))
        if depth == window_bytes:
            break
        next_depth = min(window_bytes, depth * (64 // pointer_bits))
        is_singleton = is_boundary[:-1] & is_boundary[1:]
        unresolved_suffixes = suffixes[~is_singleton & (suffixes + next_depth <= size)]
        keys = pointers[unresolved_suffixes]
        for offset in range(depth, next_depth, depth):
            keys = (
                keys << pointer_bits
                | pointers[unresolved_suffixes + min(offset, next_depth - depth)]
            )
        depth = next_depth
    return pointers


def _compute_chunk_runs(
    data: bytes, window_bytes: int, qgram_bytes: int
) -> tuple[np.ndarray, ...]:
    qgram_hashes = _hash_qgrams(data, qgram_bytes)
    anchors, covered_bytes = qgram_hashes, qgram_bytes
    while covered_bytes < window_bytes:
        step = min(covered_bytes - qgram_bytes + 1, window_bytes - covered_bytes)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered_bytes += step
    bounds = np.flatnonzero(
        np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    )
    if np.diff(bounds).max() > _MAX_RUN_LENGTH:
        split_points = [
            np.arange(start, end, _MAX_RUN_LENGTH)
            for start, end in zip(bounds, bounds[1:])
        ]
        bounds = np.concatenate([*split_points, bounds[-1:]])
    anchors = anchors[bounds[:-1]]
    candidates = np.sort(qgram_hashes[qgram_hashes <= anchors.max()])
    anchor_recurs = (
        candidates.searchsorted(anchors, "right") - candidates.searchsorted(anchors) > 1
    )
    return anchors.view(np.int64), bounds[:-1], np.diff(bounds), anchor_recurs


def _pack_prefix_bytes(data: bytes, width: int) -> np.ndarray:
    """Pack each suffix's first ``width`` bytes (at most 8) into a uint64, skipping shorter ones."""
    words = np.ndarray(
        len(data) - width + 1, "<u8", data + bytes(_WORD_BYTES), strides=(1,)
    )
    return words & np.uint64(2 ** (8 * width) - 1)


def _hash_qgrams(data: bytes, qgram_bytes: int) -> np.ndarray:
    covered_bytes = min(qgram_bytes, _WORD_BYTES)
    hashes = _pack_prefix_bytes(data, covered_bytes) * _HASH_MULTIPLIER
    while covered_bytes < qgram_bytes:
        step = min(covered_bytes, qgram_bytes - covered_bytes)
        hashes = ((hashes ^ hashes >> 29)[:-step] + hashes[step:]) * _HASH_MULTIPLIER
        covered_bytes += step
    return hashes
