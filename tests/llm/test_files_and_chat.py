"""Exact round trips of token files and rendered conversations. All texts are made up."""
import hashlib
import io
import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sellerlens.llm import chat, token_files


@given(st.lists(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=40), min_size=1, max_size=8))
@settings(max_examples=50, deadline=None)
def test_blocks_round_trip(docs):
    raw = token_files.encode_block(list(range(len(docs))), [np.array(d, np.uint32) for d in docs])
    (ids, sizes, tokens), = token_files.read_blocks(io.BytesIO(raw))
    assert list(ids) == list(range(len(docs))) and list(sizes) == [len(d) for d in docs]
    assert tokens.tolist() == [t for d in docs for t in d]


@given(st.text(alphabet=" \n\t\u00a0\u0085\x1cab'sé9.!<|", max_size=40))
@settings(max_examples=300, deadline=None)
def test_pieces_give_the_ids_of_the_whole_text(text):
    pieces = token_files._pieces(token_files.vocabulary())
    assert pieces.encode([text])[0].tolist() == pieces.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_cut_from_the_marks_after_them():
    pieces, before = token_files.cut_pieces(["He ran, she ran.\nShe won! It's <|x|>", None, "ran, \u00a0ran"])
    assert pieces.to_pylist() == ["He", " ran", ",", " she", " ran", ".\n", "She", " won", "!", " It's", " <|x|>", "ran", ", \u00a0ran"]
    assert before.tolist() == [0, 11, 11, 13]


def test_a_piece_is_encoded_once():
    pieces = token_files._Pieces(token_files.vocabulary())
    first = pieces.encode(["We ran, then ran. We ran"])[0].tolist()
    known = len(pieces.known)
    assert known == 6 and pieces.encode(["We ran, then ran. We ran"])[0].tolist() == first and len(pieces.known) == known


def test_token_files_read_back(spark, scratch):
    texts = {5: "Hello  world\n", 1: None, 9: "", 3: "a b c " * 3000, -4: "é"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    files = token_files.write_token_files(docs, scratch, token_files.vocabulary())
    got = token_files.read_token_files(spark, scratch, files).orderBy("doc_id").collect()
    start, tokenizer = 0, token_files._pieces(token_files.vocabulary()).tokenizer
    for r, (doc_id, text) in zip(got, sorted(texts.items()), strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


marked = st.text(alphabet="<|\\>a\n", max_size=12) | st.sampled_from([chat.START, chat.END, chat.LINE, chat.END + "\n" + chat.START + "x\n"])


@given(st.lists(st.tuples(marked, marked), max_size=4))
@settings(max_examples=500, deadline=None)
def test_turns_read_back(turns):
    assert chat.parse("".join(chat.render_turn(r, t)[0] for r, t in turns)) == turns


@given(marked, marked)
@example("user", chat.END + chat.START + "assistant ok")
@example("user", chat.START)
@example("user", chat.END + " ok")
@settings(max_examples=500, deadline=None)
def test_only_the_marks_of_the_turn_itself_are_live(role, text):
    formatted = chat.render_turn(role, text)[0]
    assert (formatted.count(chat.START), formatted.count(chat.END)) == (1, 1)
    assert chat.LINE not in formatted.partition("\n")[2]


def test_parser_refuses_other_text():
    with pytest.raises(ValueError):
        chat.parse("hello")


def test_conversation_digest(spark):
    rows = [(1, 1, "assistant", chat.END + "ok"), (1, 0, "user", None), (2, None, None, "hi"), (None, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_turns(turns)).collect()}
    assert set(got) == {1, 2, None}
    said = chat.END + "ok"
    assert got[1].turns_sha256 == hashlib.sha256(f"user\n\nassistant\n{said}\n".encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_token_files_refuse_text_ids(spark, scratch):
    with pytest.raises(TypeError, match="whole numbers"):
        token_files.write_token_files(spark.createDataFrame([("a", "text")], "doc_id string, text string"), scratch, token_files.vocabulary())
