"""Tests for the executor-side XML reader. All documents are synthetic, including the malformed ones."""

import io
import sys
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlink.sources import xml_stream
from meterlink.sources.xml_stream import (
    LOCAL_NAME_CACHE,
    TAG_SAMPLE_EVENTS,
    StreamingDocument,
    read_split,
    read_chunks,
    extract_tag_values,
)


def read(chunks):
    """Parse a document and return its parse state and the tag values of each R element."""
    document = StreamingDocument(chunks)
    records = [
        extract_tag_values(e)
        for batch in document
        for e in batch
        if LOCAL_NAME_CACHE[e.tag] == "R"
    ]
    return document.outline["state"], records


def outline(text):
    document = StreamingDocument(read_chunks(io.BytesIO(text.encode())))
    list(document)
    return document.outline


@pytest.mark.parametrize(
    ("children", "value"),
    [
        ("<A>a</A><A/><A>b</A>", "a|b"),
        ("<A/><A>a</A>", "|a"),
        ('<A k="1">x<C>y</C>z</A>', "x"),
        ("<A>\t01067\xa0</A>", "01067"),
        ('<n:A xmlns:n="urn:n">Öde<!-- c -->&amp;<![CDATA[<b>]]></n:A>', "Öde&<b>"),
    ],
)
@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16"])
def test_values_do_not_depend_on_encoding_or_chunk_size(children, value, encoding):
    content = f'<Root xmlns="urn:x"><R>{children}</R></Root>'.encode(encoding)
    single_byte_chunks = [bytes([byte]) for byte in content]
    assert read([content]) == read(single_byte_chunks) == ("ok", [{"A": value}])


def test_records_are_emitted_in_closing_tag_order():
    content = b"<R><A>1</A><G><R><A>2</A><R><A>3</A></R></R></G></R>"
    assert read([content])[1] == [{"A": "3"}, {"A": "2", "R": ""}, {"A": "1", "G": ""}]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "<Root><R><A>cut inside",
        "<Root><R><A>cut between</A></R>",
        "<Root><R/></Root><Root/>",
        "<Root><n:R/></Root>",
        '<?xml version="1.0" encoding="no-such"?><Root><R/></Root>',
        '<!DOCTYPE Root [<!ENTITY e SYSTEM "file:///elsewhere">]><Root><R>&e;</R></Root>',
    ],
)
def test_invalid_xml_is_reported_as_malformed(text):
    assert outline(text)["state"] == "malformed"
    assert outline(text)["error"]


def test_tag_detection_breaks_ties_by_first_occurrence():
    assert outline("<Root><B/><A/><A/><B/></Root>")["own_tag"] == "B"
    assert outline("<Root>text</Root>")["state"] == "childless"


@pytest.mark.parametrize(
    ("sampled", "expected"), [(1, ("Head", 1)), (2, ("R", 2)), (9, ("R", 9))]
)
def test_tag_detection_counts_only_children_starting_within_sample(sampled, expected):
    # Root and Head use three parser events, and each empty element uses two.
    padding = "<x/>" * (TAG_SAMPLE_EVENTS // 2 - 1 - sampled)
    actual = outline(f"<Root><Head>{padding}</Head>{'<R/>' * 20}</Root>")
    assert (actual["own_tag"], actual["own_tag_count"]) == expected


@pytest.mark.parametrize("wrapper", ["", "<G>"])
def test_memory_does_not_grow_with_record_count(wrapper):
    record_chunk = b"<R><A>1</A></R>\n" * 1_000
    chunks = [f"<Root>{wrapper}".encode(), *[record_chunk] * 2_000]
    allocated_blocks = [sys.getallocatedblocks() for _ in StreamingDocument(chunks)]
    assert max(allocated_blocks[250:]) <= min(allocated_blocks[250:]) + 5_000


def test_large_record_retains_values_when_children_are_detached():
    nested_records = "<R><A>inner</A></R>" * TAG_SAMPLE_EVENTS
    text = (
        f"<R><A>1</A>{nested_records}<A/><A>2</A><A/>{nested_records}<A>3</A><B/></R>"
    )
    assert read(read_chunks(io.BytesIO(text.encode())))[1][-1] == {
        "A": "1|2|3",
        "R": "",
        "B": "",
    }


def read_all_splits(content, num_splits):
    return [
        read(read_split(io.BytesIO(content), len(content), i, num_splits))
        for i in range(num_splits)
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16-le", "utf-16-be"])
def test_typical_file_is_split_evenly(encoding):
    body = "".join(f"<n:R><A>ö{i:05d}</A></n:R>\n" for i in range(30_000))
    content = (
        f'\N{BYTE ORDER MARK}<n:Root xmlns:n="urn:n"><Head/>{body}</n:Root>'.encode(
            encoding
        )
    )
    splits = read_all_splits(content, 7)
    assert [record for _, records in splits for record in records] == read([content])[1]
    assert all(
        state == "ok" and 4280 < len(records) < 4290 for state, records in splits
    )


def test_wrapped_records_are_split_at_record_boundaries():
    body = "".join(f"<R><A>{i:05d}</A></R>" for i in range(15_000))
    content = f"<Root><H><R><A>once</A></R></H><G>{body}</G><G>{body}</G><End/></Root>".encode()
    splits = read_all_splits(content, 5)
    assert [record for _, records in splits for record in records] == read([content])[1]
    assert all(
        state == "ok" and 5990 < len(records) < 6010 for state, records in splits
    )


FALSE_BOUNDARY_CASES = [
    "<!-- </R><R><A>hidden</A></R> -->",
    "<R><A><![CDATA[</R><R><A>quoted</A></R>]]></A></R>",
    "<G><R><A>wrapped</A></R><R><A>too</A></R></G>",
    "<R><R><A>inner</A></R></R>",
    "<?note </R> ?>",
    "</R>",
    "<R>",
    "</Root><Root>",
    "</G><G>",
    "<n:R/>",
]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    parts=st.lists(
        st.sampled_from(
            FALSE_BOUNDARY_CASES + [f"<R><A>{i}</A></R>" for i in range(30)]
        ),
        max_size=25,
    ),
    ending=st.sampled_from(["</Root>"] * 4 + ["</Root><!-- </R> -->", "</Root>x", ""]),
    pieces=st.integers(2, 9),
    wrapper=st.sampled_from(["{}", "{}", "<G>{}</G>", "<G xmlns:n='urn:n'>{}</G>"]),
    head=st.sampled_from([90, 4_096]),
)
def test_well_formed_splits_match_whole_file_parse(
    parts, ending, pieces, wrapper, head
):
    content = f"<Root>{wrapper.format(''.join(parts))}{ending}".encode()
    with patch.object(xml_stream, "READ_BYTES", head):
        splits = read_all_splits(content, pieces)
    if all(state != "malformed" for state, _ in splits):
        state, records = read([content])
        assert state != "malformed"
        assert [
            record for _, split_records in splits for record in split_records
        ] == records
