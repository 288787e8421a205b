"""Best-fit bin packing with conflicts for a single pool of items.

Bins are indexed by remaining capacity, and each tracks its sources and duplicate clusters in
bitmasks. If the best-fitting bin conflicts with an item, the search moves on to the next best. A
bin that has reached its source limit is indexed under each of its sources, so items from other
sources never have to scan it.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

Source = str | None


@dataclass(frozen=True)
class PackingRules:
    """Per-sequence constraints: at most ``capacity`` tokens, ``max_sources`` sources and one item
    per duplicate cluster. Each pair of sources in ``apart`` is mutually exclusive."""

    capacity: int = 2048
    max_sources: int = 4
    apart: Sequence[tuple[Source, Source]] = ()

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError("a sequence must have room for a token and a source")


@dataclass(slots=True, eq=False)
class _Bin:
    number: int
    room: int
    since: int = 0
    names: tuple[Source, ...] = ()
    sources: int = 0
    clusters: int = 0


@dataclass(slots=True)
class _BinCapacityIndex:
    """Bins by free capacity, in insertion order. ``rooms`` is a bitmask of capacities present."""

    rooms: int = 0
    bins: dict[int, dict[_Bin, None]] = field(default_factory=lambda: defaultdict(dict))

    def put(self, bin_: _Bin) -> None:
        self.bins[bin_.room][bin_] = None
        self.rooms |= 1 << bin_.room

    def take(self, bin_: _Bin) -> None:
        del self.bins[bin_.room][bin_]
        if not self.bins[bin_.room]:
            self.rooms ^= 1 << bin_.room

    def tightest(
        self, size: int, excluded_sources: int, cluster_bit: int
    ) -> _Bin | None:
        capacity = size
        while capacity_mask := self.rooms >> capacity:
            capacity += (capacity_mask & -capacity_mask).bit_length() - 1
            for candidate in self.bins[capacity]:
                if not (
                    candidate.clusters & cluster_bit
                    or candidate.sources & excluded_sources
                ):
                    return candidate
            capacity += 1
        return None


def pack_best_fit(
    items: Sequence[tuple[int, Source, int | None]], rules: PackingRules
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each (size, source, cluster) item, in input order.

    Each item goes to the compatible bin with the least remaining capacity that fits it. Ties go to
    the least recently updated bin. If no bin qualifies, a new one is opened.
    """
    source_bits: dict[Source, int] = defaultdict(lambda: 1 << len(source_bits))
    conflict_masks: dict[Source, int] = defaultdict(int)
    for left, right in rules.apart:
        conflict_masks[left] |= source_bits[right]
        conflict_masks[right] |= source_bits[left]
    # A cluster with only one item in the pool cannot conflict, so it needs no bit.
    cluster_sizes = Counter(cluster for _, _, cluster in items if cluster is not None)
    repeated_clusters = (
        cluster for cluster, count in cluster_sizes.items() if count > 1
    )
    cluster_bits = {cluster: 1 << i for i, cluster in enumerate(repeated_clusters)}
    any_source = _BinCapacityIndex()
    by_source = defaultdict(_BinCapacityIndex)
    num_bins = 0

    def get_indexes(bin_: _Bin) -> list[_BinCapacityIndex]:
        at_source_limit = len(bin_.names) == rules.max_sources
        return (
            [by_source[name] for name in bin_.names]
            if at_source_limit
            else [any_source]
        )

    for step, (size, source, cluster) in enumerate(items):
        query = size, conflict_masks[source], cluster_bits.get(cluster, 0)
        candidates = filter(
            None, (index.tightest(*query) for index in (any_source, by_source[source]))
        )
        if best_bin := min(
            candidates, key=lambda bin_: (bin_.room, bin_.since), default=None
        ):
            for index in get_indexes(best_bin):
                index.take(best_bin)
        else:
            best_bin = _Bin(num_bins, rules.capacity)
            num_bins = num_bins + 1
        yield best_bin.number, rules.capacity - best_bin.room
        if not best_bin.sources & source_bits[source]:
            best_bin.names += (source,)
        best_bin.sources |= source_bits[source]
        best_bin.clusters |= cluster_bits.get(cluster, 0)
        best_bin.room, best_bin.since = best_bin.room - size, step
        for index in get_indexes(best_bin):
            index.put(best_bin)
