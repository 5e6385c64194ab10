"""Encoders against the public libraries, token files and packing by round trip."""

import itertools
import zlib

import numpy as np
import pytest

from snaprank.llm import idfiles, packing, tokens, transducer
from snaprank.llm.tokens import TextEncoder, tokenizer_file

ODD = ["", "a b", " a", "a ", "a\nb", "a \nb", "\n", "\n\nx", "x\ty z", "é ́x", "a<|endoftext|>b <|endoftext|> c",
       "one\n\ntwo  three\t\tfour \n five\r\n\r\nsix   ", "  \x1c  a", " \n b", "a \u00a0 b\u3000\u3000c", "   ", "x" * 900,
       "don't  we'll", "x  y", "x 　y", "a\x1cb c", "ΑΣ ΣΑΣ", "Ab12 3,4!! 5\r\n7", "\n a", "Größe, ÉTÉ!"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_ids_equal_whole_text_ids(name, rows):
    encoder = TextEncoder(tokenizer_file(name))
    for text in ODD + [r[1] or "" for r in rows]:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == want, text[:50]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_memory_holds_no_long_piece_and_is_bounded(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 40_000)
    encoder = TextEncoder(tokenizer_file(name))
    for n in range(60):
        encoder.encode(" ".join(f"w{n}x{i}" for i in range(50)).encode() + b"\n\n" + b"ab" * 5000)
        held = [(k, v) for seen in (encoder, encoder.parts) for k, v in seen.items()]
        assert max(len(k[0] if isinstance(k, tuple) else k) for k, _ in held) <= tokens.LONGEST + 1
        assert sum(len(v) + 170 for _, v in held) < 80_000


def test_shortest_path_equals_best_of_all_segmentations():
    machine = transducer.Transducer(tokenizer_file("piece_bpe_32k.model"))
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for text in ["the", "hend", "nation", "über"]:
        spelled, costs = "▁" + text, []
        for cuts in itertools.product([0, 1], repeat=len(spelled) - 1):
            places = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(spelled)]
            ids = [pieces.piece_to_id(spelled[a:b]) for a, b in zip(places, places[1:])]
            if pieces.unk_id() not in ids:
                costs.append(-sum(pieces.get_score(i) for i in ids))
        ids = np.frombuffer(machine.encode(text), "<u4").tolist()
        assert -sum(pieces.get_score(i) for i in ids) == min(costs)


def test_transducer_round_trip(docs, rows):
    path = tokenizer_file("piece_bpe_32k.model")
    got = transducer.decoded(transducer.encoded(docs, path), path).collect()
    assert len(got) == len(rows) and all(r.decoded == (r.row.text or "") for r in got)


@pytest.mark.parametrize("values", [[7], [5] * 9000, [0, 2**32 - 1] * 50, list(range(10_000)) + [2**31]])
def test_blocks_give_back_their_values(values):
    data = np.array(values, "<u4").tobytes()
    frame = idfiles.pack_frame(3, 1, [None, 9], [data, data])
    [(shard, number, table, found)] = idfiles.frames(frame + b"\n")
    assert (shard, number) == (3, 1) and found.astype("<u4").tobytes() == data * 2
    assert table["known"].tolist() == [0, 1] and table["count"].tolist() == [len(values)] * 2


def test_token_files_keep_ids_and_order(spark, docs, rows, scratch_dir, monkeypatch):
    path = tokenizer_file("word_bpe_49k.json")
    monkeypatch.setattr(idfiles, "FRAME_VALUES", 300)
    idfiles.write_token_files(docs.coalesce(1), f"{scratch_dir}/ids", path, frames_per_file=2)
    files = list(spark.read.format("binaryFile").load(f"{scratch_dir}/ids").toLocalIterator())
    assert len(files) > 8 and all(len(list(idfiles.frames(bytes(f.content)))) <= 2 for f in files)
    got = idfiles.read_token_files(spark, f"{scratch_dir}/ids").orderBy("shard", "frame", "place").collect()
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)
    encoder = TextEncoder(path)
    want = [(r[0], encoder.encode((r[1] or "").encode()) + b"\2\0\0\0") for r in rows]
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=repr) == sorted(want, key=repr)


def test_packing_is_gapless_and_whole(docs, rows):
    path = tokenizer_file("byte_bpe_50k.json")
    got = packing.packed_documents(docs, path, capacity=256).collect()
    encoder, want = TextEncoder(path), []
    for doc_id, text, *_ in rows:
        ids = encoder.encode((text or "").encode()) + bytes(4)
        first = len(ids) // 4 % 256 or 256
        places = [0, *range(first, len(ids) // 4 + 1, 256)]
        want += [(doc_id, n, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for n, (a, b) in enumerate(zip(places, places[1:]))]
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.1 * sum(r.length for r in got) / 256 + 1


def test_no_rows(no_docs):
    assert packing.packed_documents(no_docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
