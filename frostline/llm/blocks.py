"""Distributed lookups of corpus-wide values for tokens or substrings, without a row for each.

The corpus is materialized once as blocks of a few megabytes. In each pass, a block collects its
distinct keys and shuffles them as one packed message per shard of the key space. Each shard
handles all its messages at once, and the next pass joins the responses back to their blocks.
A key is sent at most once per block, so hot keys cannot overload a shard, and neither keys nor
responses have to fit on one machine. Each task writes its blocks in small groups (the ``shelf``
column), and responses are bucketed the same way. Blocks are therefore never shuffled, and a
response is shuffled only once, however many passes read it. A pass can run in waves, each covering
a subset of the shards, so that only some of its messages are on disk at a time.

The shard count grows with the block count, so all-to-all messages would shrink to single keys.
Fan-out is therefore capped at ``MAX_FAN`` messages per sender. Beyond that, messages go through
relays, which merge many senders' messages and repartition them by the next digit of the key.
Responses return along the same route, and the message count per hop is linear in the corpus size.
"""

import io
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.arrays import (
    binary_array,
    unpack_binary_array,
    factorize_sorted,
    sizes_to_offsets,
)
from frostline.llm.texts import iter_batch_slices
from frostline.sources.scratch import (
    BucketSpec,
    materialize,
    releasing_shuffles,
    get_shuffle_partitions,
    temporary_tables,
)

BLOCK_BYTES = 4 << 20
# Below this many shards, an extra hop costs more than the overhead of small messages.
MAX_FAN = 4096
_BLOCKS_PER_GROUP = 4
_BLOCKS_PER_BUCKET = 16
_ADDRESS_SCHEMA = "block long, topic long, shard long"
_RESPONSE_SCHEMA = f"{_ADDRESS_SCHEMA}, answers binary, found long"

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class LookupRequest:
    """A block's lookup request for its unsigned 64-bit ``keys``.

    ``details`` builds the payload arrays sent with the keys, one element or matrix row per key.
    """

    keys: np.ndarray
    details: Callable[[], Arrays]


# A block's coroutine yields one pass's requests at a time, receives one integer per key for each,
# and returns its result. Every pass replays it from the start, so it must be deterministic.
BlockCoroutine = Generator[Sequence[LookupRequest], Sequence[np.ndarray], pa.Table]
BlockProcessor = Callable[[Arrays], BlockCoroutine]
# A handler receives all of a shard's keys, in any order, with their details. It returns an integer
# per key and a handler-defined counter; see ``Blocks.found``.
LookupHandler = Callable[..., tuple[np.ndarray, int]]


@dataclass(frozen=True)
class Blocks:
    """A materialized corpus and the lookup responses its blocks have received so far.

    A key reaches its shard in ``hops`` routing steps, each with a fan-out of ``fan``.
    ``answers`` holds one response table per wave of each pass.
    """

    stored: DataFrame
    buckets: BucketSpec
    fan: int
    hops: int
    answers: tuple[tuple[DataFrame, ...], ...] = ()

    @classmethod
    def store(
        cls,
        rows: DataFrame,
        encode: Callable[[pa.RecordBatch], tuple[Arrays, int]],
        block_bytes: int,
    ) -> "Blocks":
        """Split ``rows`` into blocks by binary ``text`` size and store the arrays and ``found``
        counter that ``encode`` returns for each. There is about one shard per full block.
        """

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_id = TaskContext.get().partitionId() << 32
            for batch in batches:
                for batch_slice in iter_batch_slices(batch["text"], block_bytes):
                    arrays, found = encode(batch[batch_slice])
                    row = {
                        "block": block_id,
                        "found": found,
                        "content": _serialize_arrays(arrays),
                    }
                    yield pa.RecordBatch.from_pylist([row])
                    block_id += 1

        (total_bytes,) = rows.agg(F.sum(F.octet_length("text"))).first()
        num_shards = (total_bytes or 0) // block_bytes + 1
        num_tasks = min(num_shards, get_shuffle_partitions(rows.sparkSession))
        buckets = BucketSpec(
            "shelf", max(num_tasks, num_shards // _BLOCKS_PER_BUCKET + 1)
        )
        blocks = _with_block_group(
            rows.mapInArrow(encode_blocks, "block long, found long, content binary")
        )
        stored = materialize(blocks, "blocks", "none", buckets._replace(gather=False))
        hops = next(hops for hops in count(1) if MAX_FAN**hops >= num_shards)
        return cls(
            stored,
            buckets,
            next(fan for fan in count(1) if fan**hops >= num_shards),
            hops,
        )

    def ask(
        self,
        processor: BlockProcessor,
        detail_types: Mapping[str, type],
        *handlers: LookupHandler,
        waves: int = 1,
    ) -> "Blocks":
        """Run the processor's next lookup pass, one request per handler, and store the responses.

        ``detail_types`` declares each detail as an ``int`` or a row of ``bytes`` per key. Results
        do not depend on the number of ``waves``, but each wave rescans all blocks.
        """
        exchange, waves = _ShardExchange(
            self.fan, self.hops, detail_types, handlers
        ), min(waves, self.fan)

        def build_messages(
            wave: int, block_id: int, requests: Sequence[LookupRequest]
        ) -> pa.Table:
            messages = pa.concat_tables(
                exchange.parcels(
                    block_id, topic, {"keys": request.keys} | request.details()
                )
                for topic, request in enumerate(requests)
            )
            return messages.filter(messages["shard"].to_numpy() % waves == wave)

        def run_wave(wave: int) -> DataFrame:
            with releasing_shuffles(
                self.stored.sparkSession
            ), temporary_tables() as persist:
                replies = exchange.replies(
                    self._visit(
                        processor, partial(build_messages, wave), exchange.schema
                    )
                )
                return persist(
                    _with_block_group(replies), "answers", "zstd", self.buckets
                )

        return replace(
            self, answers=(*self.answers, tuple(map(run_wave, range(waves))))
        )

    @property
    def found(self) -> int:
        """The sum of the counters from the latest pass, or from the blocks if no pass has run."""
        latest = self.answers[-1] if self.answers else [self.stored]
        return reduce(DataFrame.union, latest).agg(F.sum("found")).first()[0] or 0

    def conclude(self, processor: BlockProcessor, schema: str) -> DataFrame:
        """Return the processor's result for each block, once all its lookup passes have run."""
        return self._visit(processor, lambda block_id, result: result, schema)

    def _visit(
        self, processor: BlockProcessor, finalize: Callable, schema: str
    ) -> DataFrame:
        fan_out, num_passes = self.fan, len(self.answers)

        def decode(
            responses: pa.Table, pass_idx: int, topic: int, request: LookupRequest
        ) -> np.ndarray:
            mask = (responses["turn"].to_numpy() == pass_idx) & (
                responses["topic"].to_numpy() == topic
            )
            decoded = integers(
                _concat_payloads(responses.filter(mask).sort_by("shard")["answers"])
            )
            values = np.empty(len(request.keys), np.int64)
            values[_partition_keys(request.keys, fan_out)[0]] = decoded
            return values

        def process_block(block: pa.Table, responses: pa.Table | None) -> pa.Table:
            coroutine = processor(_deserialize_arrays(block["content"][0].as_buffer()))
            try:
                output = next(coroutine)
                for pass_idx in range(num_passes):
                    output = coroutine.send(
                        [
                            decode(responses, pass_idx, *pair)
                            for pair in enumerate(output)
                        ]
                    )
            except StopIteration as stop:
                output = stop.value
            return finalize(block["block"][0].as_py(), output)

        def process_first_pass(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from process_block(batch[i : i + 1], None).to_batches()

        def process_group(group: pa.Table, responses: pa.Table) -> pa.Table:
            return pa.concat_tables(
                process_block(
                    group[i : i + 1],
                    responses.filter(responses["block"].to_numpy() == block_id),
                )
                for i, block_id in enumerate(group["block"].to_numpy())
            )

        blocks = self.stored.select("shelf", "block", "content")
        if not num_passes:
            return blocks.mapInArrow(process_first_pass, schema)
        # Spark preserves bucketing through a union only if the column has no table qualifier.
        group_key = F.col("shelf").alias("to")
        response_dfs = (
            df.select(
                group_key,
                "block",
                "topic",
                "shard",
                "answers",
                F.lit(pass_idx).alias("turn"),
            )
            for pass_idx, wave_dfs in enumerate(self.answers)
            for df in wave_dfs
        )
        responses = reduce(DataFrame.union, response_dfs)
        return (
            blocks.groupBy("shelf")
            .cogroup(responses.groupBy("to"))
            .applyInArrow(process_group, schema)
        )


def _with_block_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn("shelf", F.expr(f"block div {_BLOCKS_PER_GROUP}"))


@dataclass(frozen=True)
class _ShardExchange:
    """Routes one pass's messages to their shards and the responses back to their senders."""

    fan: int
    hops: int
    details: Mapping[str, type]
    answer: Sequence[LookupHandler]

    @property
    def schema(self) -> str:
        """The message schema. ``shard`` holds the key digits used for routing so far."""
        payload_fields = ", ".join(f"{name} binary" for name in ("keys", *self.details))
        return f"{_ADDRESS_SCHEMA}, count long, {payload_fields}"

    def parcels(
        self, sender: int, topic: int, arrays: Arrays, shard: int = 0, hop: int = 0
    ) -> pa.Table:
        """Partition keys and their details into messages by this hop's key digit."""
        stride = self.fan**hop
        order, digits, bounds = _partition_keys(
            arrays["keys"] // np.uint64(stride), self.fan
        )
        address = {
            "block": np.full(len(digits), sender),
            "topic": np.full(len(digits), topic),
            "shard": shard + stride * digits.astype(np.int64),
            "count": np.diff(bounds),
        }
        names = ("keys", *self.details)
        return pa.table(
            address
            | {name: _encode_payloads(arrays[name][order], bounds) for name in names}
        )

    def replies(self, messages: DataFrame, hop: int = 1) -> DataFrame:
        """Return one response per message, given messages that have completed ``hop`` hops."""
        if hop == self.hops:
            return messages.groupBy("topic", "shard").applyInArrow(
                lambda group: self._reply(group), _RESPONSE_SCHEMA
            )
        relay = F.pmod(F.xxhash64("block"), F.lit(self.fan ** (self.hops - hop)))
        grouped = messages.withColumn("relay", relay).groupBy("topic", "shard", "relay")
        relayed = grouped.applyInArrow(
            lambda group: self._forward(group, hop), f"{self.schema}, slip binary"
        )
        relayed = materialize(relayed, "relayed", compression="zstd")
        routes = relayed.filter("slip IS NOT NULL").select(
            "block", "topic", "shard", "slip"
        )
        responses = self.replies(relayed.filter("slip IS NULL").drop("slip"), hop + 1)
        responses = responses.withColumns(
            {"order": F.col("shard"), "shard": F.col("shard") % self.fan**hop}
        )
        routes, responses = (
            df.groupBy("block", "topic", "shard") for df in (routes, responses)
        )
        return routes.cogroup(responses).applyInArrow(
            _route_responses, _RESPONSE_SCHEMA
        )

    def _reply(self, messages: pa.Table) -> pa.Table:
        keys, *details = (
            _concat_payloads(messages[name]) for name in ("keys", *self.details)
        )
        values, found = self.answer[messages["topic"][0].as_py()](
            keys.view(np.uint64), *details
        )
        senders, counts = (messages[name].to_numpy() for name in ("block", "count"))
        return _build_response_table(messages, senders, counts, values, found)

    def _forward(self, messages: pa.Table, hop: int) -> pa.Table:
        """Repartition a relay's messages and add a ``slip`` row for routing the responses back."""
        keys = _concat_payloads(messages["keys"]).view(np.uint64)
        arrays = {"keys": keys}
        for name, dtype in self.details.items():
            packed = _concat_payloads(messages[name])
            arrays[name] = (integers(packed) if dtype is int else packed).reshape(
                len(keys), -1
            )
        relay, topic, shard = (
            messages[name][0].as_py() for name in ("relay", "topic", "shard")
        )
        route = {name: messages[name].to_numpy() for name in ("block", "count")}
        route["digits"] = (
            keys // np.uint64(self.fan**hop) % np.uint64(self.fan)
        ).astype(np.uint16)
        route_row = {
            "block": [relay],
            "topic": [topic],
            "shard": [shard],
            "slip": [_serialize_arrays(route)],
        }
        tables = [self.parcels(relay, topic, arrays, shard, hop), pa.table(route_row)]
        return pa.concat_tables(tables, promote_options="default")


def _route_responses(slips: pa.Table, replies: pa.Table) -> pa.Table:
    route = _deserialize_arrays(slips["slip"][0].as_buffer())
    values = np.empty(len(route["digits"]), np.int64)
    decoded = integers(_concat_payloads(replies.sort_by("order")["answers"]))
    values[np.argsort(route["digits"], kind="stable")] = decoded
    return _build_response_table(
        slips, route["block"], route["count"], values, replies["found"].to_numpy().sum()
    )


def _build_response_table(
    source: pa.Table,
    senders: np.ndarray,
    counts: np.ndarray,
    values: np.ndarray,
    found: int,
) -> pa.Table:
    """Build one response per sender, using the topic and shard of ``source``. Only the first row
    carries ``found``, so it is counted once."""
    address = {
        name: np.full(len(senders), source[name][0].as_py())
        for name in ("topic", "shard")
    }
    payloads = _encode_payloads(values, sizes_to_offsets(counts))
    found = np.where(np.arange(len(senders)) == 0, found, 0)
    return pa.table({"block": senders, **address, "answers": payloads, "found": found})


def add_up(
    keys: np.ndarray, weights: np.ndarray, if_alone: int | None = None
) -> tuple[np.ndarray, int]:
    """Lookup handler that sums each key's weights across all blocks and counts the distinct keys
    with a positive sum. A key sent only once gets ``if_alone`` instead, if provided."""
    codes, first_indices = factorize_sorted(keys)
    totals = np.zeros(len(first_indices), np.int64)
    np.add.at(totals, codes, integers(weights))
    num_positive = int(np.count_nonzero(totals > 0))
    if if_alone is not None:
        totals[np.bincount(codes) == 1] = if_alone
    return totals[codes], num_positive


def integers(packed: np.ndarray) -> np.ndarray:
    """Decode a zigzag varint payload to int64. Details of other types arrive as raw bytes."""
    ends = np.flatnonzero(packed < 128)
    values = packed[ends].astype(np.uint64)
    pending, positions = np.arange(len(ends)), ends
    while len(pending):
        # For the first varint, index -1 wraps to the last byte, which is never a continuation byte.
        has_more = packed[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << np.uint64(7) | packed[positions] & 127
    return (values >> np.uint64(1)).view(np.int64) ^ -(values & np.uint64(1)).view(
        np.int64
    )


def _encode_payloads(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode one byte string per message. Int64 values, usually small, become zigzag varints."""
    values, bounds = values.reshape(-1), bounds * int(np.prod(values.shape[1:]))
    if values.dtype != np.int64:
        return binary_array(values.view(np.uint8), bounds * values.itemsize)
    remaining = (values << 1 ^ values >> 63).view(np.uint64)
    sizes = np.ones(len(remaining), np.int64)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= np.uint64(1 << bits)
    offsets = sizes_to_offsets(sizes)
    packed = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        packed[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> np.uint64(7)
        positions = positions[has_more] + 1
    return binary_array(packed, offsets[bounds])


def _concat_payloads(payloads: pa.ChunkedArray) -> np.ndarray:
    parts = [
        unpack_binary_array(chunk.cast(pa.binary()))[0] for chunk in payloads.chunks
    ]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint8)


def _partition_keys(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort keys by shard, the non-empty shards, and their boundaries."""
    shard = (keys % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard, kind="stable")
    shard = shard[order]
    bounds = (
        np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True]) if len(keys) else [0]
    )
    return order, shard[bounds[:-1]], np.asarray(bounds, np.int64)


def _serialize_arrays(arrays: Arrays) -> bytes:
    archive = io.BytesIO()
    compressed = pa.BufferOutputStream()
    np.savez(archive, **arrays)
    with pa.CompressedOutputStream(compressed, "zstd") as stream:
        stream.write(archive.getbuffer())
    return compressed.getvalue().to_pybytes()


def _deserialize_arrays(frozen: pa.Buffer) -> Arrays:
    with pa.CompressedInputStream(pa.BufferReader(frozen), "zstd") as stream:
        return dict(np.load(io.BytesIO(stream.read())))
