"""Which tokens of two tokenizers cover the same text, and how often across a corpus.

Each task works on Arrow tables.  Token lists are flattened, running sums of the
tokens' byte lengths give their ends, a hash join of both sides' ends finds where the
two tokenizers agree, and grouped tables count the linked ids.  Spark merges the
counts of all tasks and hands every task the merged counts of its own links.

Neither tokenizer joins characters across the start of a word, so each distinct
passage (a word with the space before it) is tokenised and aligned once per chunk.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.groups import stored
from changeloom.llm.subwords import byte_level
from changeloom.llm.text import chunks, is_space, utf8
from changeloom.session import read_table

LINKS = {"link_sizes": np.int32, "link_pair": np.int32, "link_times": np.int64}  # compressed arrays per chunk
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
WIDE = 16  # tokens of a group beyond which equal ones are counted before they are linked
CHUNK_BYTES = 1 << 20  # of text that is aligned at once; a task's memory grows with it
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[object, pa.Array]:
    """The sentence-piece model at ``path`` and the bytes that each of its ids stands for."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    spelled = [bytes.fromhex(m[1]) if (m := BYTE_PIECE.fullmatch(name)) else name.replace("▁", " ").encode() for name in names]
    return model, pa.array(spelled, pa.large_binary())


def passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The passages of each text with a space before it, and where each text's passages start.

    A passage starts at a space after a character that is surely not white space.  A space
    that ends a text stays with the word before it, since the pieces of a lone space are none.
    """
    data, starts = utf8(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), pc.fill_null(texts, "").cast(pa.large_string()), pa.scalar("", pa.large_string())))
    before = np.concatenate([np.full(2, 32, np.uint8), data])
    last, lead = before[1:-1], before[:-2]
    solid = (last < 128) & ~is_space(last) | (last >= 128) & (lead >= 0xC3) & (lead <= 0xDF)
    first = (data == 32) & solid
    first[starts[1:] - 1] = False
    first[starts[:-1]] = True
    begins = np.flatnonzero(first)
    offsets = np.append(begins, len(data)).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return found, np.searchsorted(begins, starts)


def _listed(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _joined(values: pa.Array, bounds: np.ndarray, mark: str) -> pa.Array:
    """The texts between neighbouring bounds in one, with a mark between them."""
    return pc.binary_join(_listed(values, bounds), pa.scalar(mark, pa.large_string()))


def _byte_tokens(spelled: list[str], path: str) -> tuple[pa.Array, pa.Array]:
    """The byte-level ids of each passage, and each id's length in bytes.

    Passages that end in white space are encoded alone, since what follows would change their tokens.
    """
    encoding, own = byte_level(path)
    sizes = np.fromiter(map(len, own), np.int64, len(own))
    loose = [k for k, text in enumerate(spelled) if text[-1:].isspace()]
    joined = "".join(["" if text[-1:].isspace() else text for text in spelled])
    ids = encoding.encode_to_numpy(joined) if joined else np.zeros(0, np.uint32)
    lengths = np.fromiter((len(text.encode()) for text in spelled), np.int64, len(spelled))
    lengths[loose] = 0
    bounds = np.append(0, np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(lengths), side="right"))
    if loose:
        odd = [encoding.encode_ordinary(spelled[k]) for k in loose]
        ids = np.insert(ids, np.repeat(bounds[loose], [len(found) for found in odd]), np.concatenate(odd).astype(np.uint32))
        bounds[1:] += np.cumsum(np.bincount(loose, [len(found) for found in odd], len(spelled)).astype(np.int64))
    return _listed(pa.array(ids.astype(np.int64)), bounds), pa.array(sizes[ids])


def _faithful(spelled: pa.Array, b: pa.Array, own: pa.Array) -> np.ndarray:
    """Which passages the pieces' bytes spell exactly."""
    written = pc.take(own, b.flatten())
    ends = np.append(0, np.cumsum(pc.binary_length(written).to_numpy()))
    size = np.diff(ends[b.offsets.to_numpy()])
    same = size == pc.binary_length(spelled.cast(pa.large_binary())).to_numpy()
    (left, _), (right, bounds) = utf8_bytes(pc.filter(written, pa.array(np.repeat(same, pc.list_value_length(b).to_numpy())))), utf8_bytes(spelled.filter(pa.array(same)))
    wrong = np.searchsorted(bounds, np.flatnonzero(left != right), side="right") - 1
    same[np.flatnonzero(same)[wrong]] = False
    return same


def utf8_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values' bytes in a row and where each value starts; the values need not be text."""
    _, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8), starts - starts[0]


def _per(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between neighbouring bounds."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])


def _counted(tokens: pa.Table, wide: np.ndarray) -> pa.Table:
    """The tokens with their number, those of wide groups once per group and id."""
    name = tokens.column_names[1]
    merged = tokens.filter(pa.array(wide)).group_by(["group", name], use_threads=False).aggregate([([], "count_all")])
    narrow = tokens.filter(pa.array(~wide))
    single = narrow.append_column("count_all", pa.array(np.ones(len(narrow), np.int64)))
    return pa.concat_tables([single, merged]).rename_columns(["group", name, f"n_{name}"])


def aligned_passages(spelled: pa.Array, paths: tuple[str, str]) -> tuple[pa.Table, pa.Table]:
    """Per passage whether both tokenizers spell it, its counts and groups, and its linked ids with their number.

    A group reaches from one byte offset where tokens of both sides end to the next one.
    """
    model, own = _pieces(paths[1])
    plain = spelled.to_pylist()
    a, a_size = _byte_tokens(plain, paths[0])
    b = pa.array(model.encode([text[1:] for text in plain], num_threads=1), pa.list_(pa.int64()))
    good = _faithful(spelled, b, own)
    in_a, in_b = (pa.array(good[pc.list_parent_indices(side).to_numpy()]) for side in (a, b))
    a_size, b_size = a_size.filter(in_a), pc.binary_length(pc.take(own, b.flatten())).filter(in_b)
    kept = pa.array(good)
    a, b = a.filter(kept), b.filter(kept)
    # The running end names the passage and the place in it, as both sides cover the same bytes.
    sides = [(side, pc.cumulative_sum(size.cast(pa.int64()))) for side, size in ((a, a_size), (b, b_size))]
    shared = pa.table({"end": sides[0][1]}).join(pa.table({"end": sides[1][1]}), "end", join_type="inner", use_threads=False)
    shared = np.sort(shared["end"].to_numpy())
    groups = [np.searchsorted(shared, end.to_numpy()) for _, end in sides]
    wide = np.any([np.bincount(group, minlength=len(shared)) > WIDE for group in groups], axis=0)
    texts, counted = [], []
    for name, (side, _), group in zip("ab", sides, groups, strict=True):
        ids = side.flatten()
        texts.append(_joined(ids.cast(pa.large_string()), np.searchsorted(group, np.arange(len(shared) + 1)), ","))
        counted.append(_counted(pa.table({"group": group, name: ids}), wide[group]))
    ends = np.append(0, np.cumsum(pc.binary_length(spelled.filter(kept).cast(pa.large_binary())).to_numpy()))
    bounds = np.searchsorted(shared, ends, side="right")
    together = _joined(pc.binary_join_element_wise(*texts, pa.scalar("|", pa.large_string())), bounds, ";")
    links = counted[0].join(counted[1], "group", join_type="inner", use_threads=False)
    numbers = np.flatnonzero(good)
    passage = numbers[np.searchsorted(bounds, links["group"].to_numpy(), side="right") - 1]
    pair = links["a"].to_numpy() << 32 | links["b"].to_numpy()
    times = links["n_a"].to_numpy() * links["n_b"].to_numpy()
    order = np.argsort(passage, kind="stable")
    linked = pa.table({"passage": passage[order], "pair": pair[order], "times": times[order]})
    table = {"n_a": pc.list_value_length(a), "n_b": pc.list_value_length(b), "n_groups": np.diff(bounds)}
    sizes = {name: np.zeros(len(good), np.int64) for name in COUNTS}
    for name, values in table.items():
        sizes[name][numbers] = values
    np.add.at(sizes["n_links"], passage, times)
    back = np.full(len(good), -1, np.int64)
    back[numbers] = np.arange(len(numbers))
    spelled_groups = together.take(pa.array(back, mask=back < 0)) if len(numbers) else pa.nulls(len(good), pa.large_string())
    return pa.table({"good": good, **sizes, "groups": spelled_groups}), linked


def _code_type(passages: int) -> np.dtype:
    """The smallest type for a passage's number in its chunk."""
    return np.dtype(np.uint16 if passages <= 1 << 16 else np.int32)


def _first(value: np.ndarray | pa.Array, rows: int) -> pa.Array:
    """A column whose first row holds the value, an array as a list and numbers compressed; the other rows are null."""
    if isinstance(value, pa.Array):
        return pa.ListArray.from_arrays(pa.array([0, *[len(value)] * rows], pa.int32()), value, mask=pa.array([False, *[True] * (rows - 1)]))
    return pa.array([zstandard.compress(value.tobytes(), 1), *[None] * (rows - 1)], pa.binary())


def aligned_texts(ids: pa.Array, texts: pa.Array, paths: tuple[str, str]) -> pa.RecordBatch:
    """A row per text with its counts and passages.

    The first row also holds the passages' links, and in how many texts each pair of ids is linked.
    """
    found, at = passages(texts)
    coded = found.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    table, links = aligned_passages(coded.dictionary, paths)
    held = pc.fill_null(pc.binary_length(texts.cast(pa.large_binary())), 0).to_numpy(zero_copy_only=False) > 0
    fine = held & (_per(~table["good"].to_numpy()[codes], at) == 0)
    codes, at = codes[np.repeat(fine, np.diff(at))], np.append(0, np.cumsum(np.where(fine, np.diff(at), 0)))
    sums = {name: pa.array(_per(table[name].to_numpy()[codes], at)) for name in COUNTS}
    groups = _joined(table["groups"].combine_chunks().take(pa.array(codes)), at, ";")
    digests = [hashlib.sha256(text.as_buffer()).hexdigest() if ok else "" for text, ok in zip(groups, fine, strict=True)]

    pairs = links["pair"].combine_chunks().dictionary_encode()
    own = pa.table({"passage": links["passage"], "pair": pairs.indices})
    seen = pa.table({"text": np.repeat(np.arange(len(texts)), np.diff(at)), "passage": codes}).group_by(["text", "passage"], use_threads=False).aggregate([])
    linked = seen.join(own, "passage", join_type="inner", use_threads=False).select(["text", "pair"]).group_by(["text", "pair"], use_threads=False).aggregate([])
    documents = np.bincount(linked["pair"].to_numpy(), minlength=len(pairs.dictionary))
    numbers, rows = codes.astype(_code_type(len(table))), len(texts)
    linked_by = {"link_sizes": np.bincount(links["passage"].to_numpy(), minlength=len(table)), "link_pair": pairs.indices.to_numpy(), "link_times": links["times"].to_numpy()}
    columns = {
        "id": ids,
        **sums,
        "groups_sha256": pa.array(digests, pa.string()),
        "passages": pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer((at * numbers.itemsize).astype(np.int32)), pa.py_buffer(numbers)]),
        **{name: _first(linked_by[name].astype(kind), rows) for name, kind in LINKS.items()},
        "pairs": _first(pairs.dictionary, rows),
        "documents": _first(pa.array(documents, pa.int64()), rows),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _aligned(paths: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        for part in chunks(batches, limit=CHUNK_BYTES):
            rows = aligned_texts(part["id"], part["text"], paths)
            yield rows.add_column(0, "chunk", pa.array(np.full(len(rows), chunk)))
            chunk += 1
        pa.default_memory_pool().release_unused()  # the worker lives on beside later stages

    return run


def align(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts' own counts with all that ``link_counts`` and ``scored_links`` need, written to the shared folder."""
    kind = docs.schema[id_col].dataType.simpleString()
    columns = ["chunk long", f"id {kind}", *(f"{name} long" for name in COUNTS), "groups_sha256 string", "passages binary"]
    columns += [*(f"{name} binary" for name in LINKS), "pairs array<long>", "documents array<long>"]
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return stored(plain.mapInArrow(_aligned((byte_path, piece_path)), ", ".join(columns)), "aligned-texts")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, its ids ``a`` and ``b``, in how many documents they are linked, and whether no other ``b`` is linked with ``a`` in more."""
    partial = aligned.where(F.col("pairs").isNotNull()).select(F.explode(F.arrays_zip("pairs", "documents")).alias("own"))
    merged = partial.groupBy(F.col("own.pairs").alias("pair")).agg(F.sum("own.documents").alias("documents"))
    merged = stored(merged.select("pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "documents"), "link-counts")
    most = merged.groupBy("a").agg(F.max("documents").alias("most"))
    return merged.join(most, "a").select("pair", "a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up each text's scores; the links of a chunk come before its texts."""
    scores: list[np.ndarray] = []
    code_type = np.dtype(np.uint16)
    for batch in batches:
        start = 0
        for head in [*pc.indices_nonzero(pc.is_valid(batch["link_sizes"])).to_pylist(), len(batch)]:
            part = batch.slice(start, head - start)
            if len(part):
                data, bounds = utf8_bytes(part["passages"].cast(pa.large_binary()))
                codes = np.frombuffer(data.tobytes(), code_type)
                sums = [pa.array(_per(each[codes], bounds // code_type.itemsize)) for each in scores]
                yield pa.RecordBatch.from_arrays([*(part[name] for name in ("id", *COUNTS)), *sums, part["groups_sha256"]], ["id", *COUNTS, "n_best", "count_sum", "groups_sha256"])
            if head < len(batch):
                sizes, pair, times = (np.frombuffer(zstandard.decompress(batch[name][head].as_py()), kind) for name, kind in LINKS.items())
                code_type, bounds = _code_type(len(sizes)), np.append(0, np.cumsum(sizes))
                scores = [_per(batch[name][head].values.to_numpy()[pair] * times, bounds) for name in ("best", "count")]
            start = head + 1


def scored_links(aligned: DataFrame, counts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document its counts, how many of its links are their ``a`` id's most usual ones, and the sum of its links' counts."""
    wanted = aligned.select("chunk", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair")
    own = F.array_sort(F.collect_list(F.struct("place", "documents", F.col("best").cast("long").alias("best"))))
    found = wanted.groupBy("chunk").agg(own.alias("own")).select("chunk", F.col("own.best").alias("best"), F.col("own.documents").alias("count"))
    none = F.array().cast("array<long>")
    heads = aligned.where(F.col("link_sizes").isNotNull()).select("chunk", *LINKS).join(found, "chunk", "left")
    heads = heads.withColumns({name: F.coalesce(name, none) for name in ("best", "count")})
    texts = aligned.select("chunk", "id", *COUNTS, "groups_sha256", "passages")
    rows = heads.unionByName(texts, allowMissingColumns=True).repartition("chunk").sortWithinPartitions("chunk", F.col("link_sizes").isNull())
    columns = [f"id {aligned.schema['id'].dataType.simpleString()}", *(f"{name} long" for name in [*COUNTS, "n_best", "count_sum"]), "groups_sha256 string"]
    return rows.mapInArrow(_scored, ", ".join(columns)).withColumnRenamed("id", id_col)


def token_alignment(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer cover each text.

    ``groups_sha256`` is the hash of all groups in order, as ``a1,a2|b1;a3|b2``.  A text
    that is null or empty, or that the pieces do not spell exactly, has no tokens: its
    counts are 0 and its hash is ''.  Rows with equal or null ids each count as a document.
    """
    aligned = align(docs, byte_path, piece_path, id_col, text_col)
    return scored_links(aligned, link_counts(aligned), id_col)


def run_token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """All documents, by the tokenizers in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment(read_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
