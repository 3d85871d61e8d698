"""Pack a pool of documents into sequences of several lengths and assign them to training steps.

See Yao et al., "Hierarchical balance packing" (2025).
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple


class DocumentChunk(NamedTuple):
    """A contiguous token span of the document at index `document` in the pool."""

    length: int
    document: int
    start: int


class PackedSequence(NamedTuple):
    """A training sequence: its context length (`tier`) and its ordered chunks (`pieces`)."""

    tier: int
    pieces: list[DocumentChunk]

    def attention_cost(self) -> int:
        """Return the sum of squared chunk lengths, since tokens attend only within their chunk."""
        return sum(chunk.length**2 for chunk in self.pieces)


class _TierQueues:
    """Pending chunks, sorted by length and queued in the shortest tier that fits them."""

    def __init__(self, tiers: Sequence[int]):
        self._tiers = tiers
        self.by_tier: dict[int, list[DocumentChunk]] = {tier: [] for tier in tiers}

    def tier_for(self, length: int) -> int:
        return self._tiers[bisect_left(self._tiers, length)]

    def route(self, chunk: DocumentChunk) -> None:
        insort(self.by_tier[self.tier_for(chunk.length)], chunk)

    def take(self, capacity: int) -> DocumentChunk | None:
        """Pop the longest chunk that fits, or else a prefix of the shortest; None if empty."""
        for queue in reversed(self.by_tier.values()):
            if num_fitting := bisect_right(queue, capacity, key=attrgetter("length")):
                return queue.pop(num_fitting - 1)
        for queue in self.by_tier.values():
            if queue:
                length, doc_index, start = queue.pop(0)
                self.route(
                    DocumentChunk(length - capacity, doc_index, start + capacity)
                )
                return DocumentChunk(capacity, doc_index, start)
        return None


def pack(lengths: Sequence[int], tiers: Sequence[int]) -> list[PackedSequence]:
    """Pack documents of the given lengths into sequences. `tiers` must be in ascending order.

    A long document fills whole sequences of the longest tier, and its remainder is queued like a
    short document. Tiers are packed in descending order, longest chunk first, and spare capacity is
    filled from the shorter tiers. A chunk is split only when no whole chunk fits. Every sequence
    except the last is therefore exactly full.
    """
    max_length = tiers[-1]
    queues = _TierQueues(tiers)
    sequences = []
    for doc_index, length in enumerate(lengths):
        remainder = length % max_length
        for start in range(0, length - remainder, max_length):
            sequences.append(
                PackedSequence(
                    max_length, [DocumentChunk(max_length, doc_index, start)]
                )
            )
        if remainder:
            queues.route(DocumentChunk(remainder, doc_index, length - remainder))
    for tier in reversed(tiers):
        while queues.by_tier[tier]:
            chunks, capacity = [], tier
            while capacity and (chunk := queues.take(capacity)):
                chunks.append(chunk)
                capacity -= chunk.length
            sequences.append(PackedSequence(queues.tier_for(tier - capacity), chunks))
    return sequences


def balance_across_devices(
    sequences: list[PackedSequence], tiers: Sequence[int], num_devices: int
) -> Iterator[tuple[int, int, PackedSequence]]:
    """Yield `(step, device, sequence)` assignments that balance each step's load across devices.

    A step contains sequences of one tier and similar cost, enough to give each device as many
    tokens as the longest tier. They are assigned to devices in snake order. Only the last step of
    a tier may be incomplete.
    """
    step = 0
    for tier in tiers:
        by_cost = sorted(
            (s for s in sequences if s.tier == tier), key=PackedSequence.attention_cost
        )
        batch_size = num_devices * (tiers[-1] // tier)
        for start in range(0, len(by_cost), batch_size):
            for index, sequence in enumerate(by_cost[start : start + batch_size]):
                round_index, offset = divmod(index, num_devices)
                yield step, (
                    num_devices - 1 - offset if round_index % 2 else offset
                ), sequence
            step += 1
