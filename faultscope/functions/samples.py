"""Statistics over a small sample stored as a sorted array in a single row.

Sorted input makes results bit-for-bit identical regardless of row order and partitioning. This
matters because a rounding difference can decide whether a value is on a band boundary or outside it.
"""


def collect_sorted_sample(value: str) -> str:
    """Collect a group's non-null values into a sorted array. The group size must be bounded."""
    return f"sort_array(collect_list({value}))"


def merge_samples(sample: str) -> str:
    """Merge a group's samples into one sorted array."""
    return f"sort_array(flatten(collect_list({sample})))"


def percentile(sample: str, percent: int | str) -> str:
    """Return the exact, linearly interpolated percentile, or null for an empty sample."""
    scaled_index = f"((size({sample}) - 1) * {percent})"
    lower = f"{sample}[int({scaled_index} div 100)]"
    upper = f"{sample}[int(({scaled_index} + 99) div 100)]"
    value = f"{lower} + ({upper} - {lower}) * (mod({scaled_index}, 100) / 100)"
    return f"if(size({sample}) > 0, {value}, NULL)"


def mean(sample: str) -> str:
    """Return the mean of a non-empty sample. The result is exact when all values are equal."""
    return f"({sample}[0] + {_offset_sum(sample)} / size({sample}))"


def standard_deviation(sample: str) -> str:
    """Return the sample standard deviation, or 0 for fewer than two values.

    Uses offsets from the minimum and a single division, so equal values give exactly 0
    and integers such as 1, 2, 3 give exactly 1.
    """
    size = f"double(size({sample}))"
    offset = f"(x - {sample}[0])"
    sum_squares = (
        f"aggregate({sample}, 0D, (so_far, x) -> so_far + {offset} * {offset})"
    )
    variance = f"({size} * {sum_squares} - power({_offset_sum(sample)}, 2)) / ({size} * ({size} - 1))"
    return f"if({size} > 1, sqrt({variance}), 0D)"


def _offset_sum(sample: str) -> str:
    return f"aggregate({sample}, 0D, (so_far, x) -> so_far + (x - {sample}[0]))"
