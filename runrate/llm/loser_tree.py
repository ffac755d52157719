"""K-way merge of sorted, front-coded string runs, using longest common prefix (LCP) lengths to skip comparisons.

See Ng and Kakehi, "Merging string sequences by longest common prefixes", 2008, and Bingmann, Sanders
and Schimek, "Communication-efficient string sorting", 2020.
"""

from collections.abc import Sequence

_EXHAUSTED = -1


def merge_runs(
    prefix_lengths: Sequence[int], suffixes: Sequence[bytes], run_offsets: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the indices of all strings in sorted order, and each one's LCP with its predecessor, in bytes.

    String ``i`` is the first ``prefix_lengths[i]`` bytes of its predecessor in its run, followed by ``suffixes[i]``.
    Run ``r`` holds the strings from ``run_offsets[r]`` up to ``run_offsets[r + 1]`` and must not be empty.

    Each tree node stores the loser of its comparison and its LCP with the winner. On the path from the last
    emitted run to the root, all LCPs are relative to the emitted string. The longer LCP therefore wins
    outright, and bytes are compared only when the LCPs are equal, starting at that offset.
    """
    num_runs = len(run_offsets) - 1
    cursors = list(run_offsets[:-1])
    heads = [suffixes[start] for start in cursors]
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs
    order, lcps = [], []

    def sift_up(run: int, lcp: int) -> tuple[int, int]:
        node = (num_runs + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node] = run
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                suffix = heads[run][lcp:]
                other_suffix = heads[other_run][lcp:]
                if other_suffix < suffix:
                    losers[node], run, suffix, other_suffix = (
                        run,
                        other_run,
                        other_suffix,
                        suffix,
                    )
                if other_suffix.startswith(suffix):
                    suffix_lcp = len(suffix)
                else:
                    suffix_lcp = 0
                    while suffix[suffix_lcp] == other_suffix[suffix_lcp]:
                        suffix_lcp += 1
                loser_lcps[node] = lcp + suffix_lcp
            node >>= 1
        return run, lcp

    # Build the tree. Each insertion stops at the first empty node, so only the last one returns the overall winner.
    for initial_run in range(num_runs):
        winner, winner_lcp = sift_up(initial_run, 0)
    for _ in suffixes:
        order.append(cursors[winner])
        lcps.append(winner_lcp)
        next_idx = cursors[winner] = cursors[winner] + 1
        if next_idx < run_offsets[winner + 1]:
            heads[winner] = (
                heads[winner][: prefix_lengths[next_idx]] + suffixes[next_idx]
            )
            winner, winner_lcp = sift_up(winner, prefix_lengths[next_idx])
        else:
            winner, winner_lcp = sift_up(winner, _EXHAUSTED)
    return order, lcps
