"""Read an XML file, or one piece of a large one, as a stream of elements within a task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import takewhile
from operator import attrgetter
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    XMLPullParser,
)
from xml.parsers import expat

from meterlink.sources.files import READ_BYTES

# How many element starts and ends of a file are sampled to infer its record tag.
TAG_SAMPLE_EVENTS = 250_000
# A child of the root starts within the sample if no more elements than this ended before it.
_MAX_SAMPLE_ELEMENTS = (TAG_SAMPLE_EVENTS - 2) // 2
# The elements of this much text fit the processor's cache, which makes parsing a quarter faster.
_CHUNK_BYTES = 32 * 1024

OUTLINE_SCHEMA = (
    "state string, error string, own_tag string, own_tag_count bigint, "
    "fills_sample boolean, elements map<string, bigint>"
)


class _LocalNameCache(dict):
    def __missing__(self, name: str) -> str:
        local = self[name] = name.rpartition("}")[2]
        return local


# Element names without their namespace, worked out once per name.
LOCAL_NAME_CACHE = _LocalNameCache()


class StreamingDocument:
    """One pass over XML text, which gives its elements in batches, in the order they end.

    A batch is emptied and detached once the next is asked for, so memory does not grow with the
    number of records. Afterwards ``outline`` says whether the text was ``ok``, ``childless`` or
    ``malformed``. A fault only ends the pass, so the batches before it must not be trusted until
    then.
    """

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._chunks = chunks
        self.outline: dict[str, object] = {}

    def __iter__(self) -> Iterator[list[Element]]:
        # Below an element of our own, the root can be reached before it ends.
        builder = TreeBuilder()
        holder = builder.start("", {})
        names = Counter()
        sample = []
        sampled_children = None
        pruned = {}
        try:
            for batch in filter(None, self._parse(builder)):
                names.update(map(attrgetter("tag"), batch))
                if sampled_children is None:
                    sample += batch
                    sampled_children = _count_sampled_children(holder[0], sample)
                    sample = sample if sampled_children is None else []
                yield batch
                # Of an element that has ended, its parent needs only the name and the text.
                for parent in filter(len, batch):
                    del parent[:]
                if sampled_children is not None:
                    pruned = _prune_finished_children(holder[0], pruned)
        except (ParseError, LookupError, ValueError) as error:
            self.outline = {"state": "malformed", "error": str(error)}
        else:
            self.outline = _build_outline(sampled_children, names)

    def _parse(self, builder: TreeBuilder) -> Iterator[list[Element]]:
        parser = XMLPullParser(_parser=XMLParser(target=builder))
        for chunk in self._chunks:
            parser.feed(chunk)
            yield [element for _, element in parser.read_events()]
        parser.close()
        yield [element for _, element in parser.read_events()]


def _count_sampled_children(root: Element, ended: list[Element]) -> Counter | None:
    """The names of the root's children that start within the sample, once that is complete."""
    if len(ended) <= _MAX_SAMPLE_ELEMENTS and ended[-1] is not root:
        return None
    within = takewhile(set(ended[:_MAX_SAMPLE_ELEMENTS]).__contains__, root)
    return Counter(
        LOCAL_NAME_CACHE[child.tag] for child in root[: len(list(within)) + 1]
    )


def _prune_finished_children(
    root: Element, pruned: dict[Element, tuple]
) -> dict[Element, tuple]:
    """Drop from the open elements all children that cannot change their :func:`tag_values`.

    Those are the ones without text, beyond the two that show that a tag repeats. ``pruned`` holds,
    from the call before, how many children of each open element are dealt with, and their names.
    """
    parent, progress = root, {}
    while len(parent):
        done, seen = pruned.get(parent) or (0, Counter())
        kept = []
        for child in parent[done:-1]:
            if seen[child.tag] < 2 or child.text and not child.text.isspace():
                seen[child.tag] += 1
                kept.append(child)
        parent[done:-1] = kept
        progress[parent], parent = (done + len(kept), seen), parent[-1]
    return progress


def _build_outline(sampled_children: Counter, names: Counter) -> dict[str, object]:
    ((own_tag, own_tag_count),) = sampled_children.most_common(1) or [(None, None)]
    elements = Counter()
    for name, count in names.items():
        elements[LOCAL_NAME_CACHE[name]] += count
    return {
        "state": "ok" if sampled_children else "childless",
        "own_tag": own_tag,
        "own_tag_count": own_tag_count,
        "fills_sample": names.total() - 1 > _MAX_SAMPLE_ELEMENTS,
        "elements": elements,
    }


def extract_tag_values(record: Element) -> dict[str, str]:
    """The stripped leading text of each direct child, by tag.

    The values of a repeated tag are joined by ``|``; empty ones after the first are left out.
    """
    values = {
        LOCAL_NAME_CACHE[child.tag]: (child.text or "").strip() for child in record
    }
    if len(values) == len(record):
        return values
    repeats: dict[str, list[str]] = {tag: [] for tag in values}
    for child in record:
        repeats[LOCAL_NAME_CACHE[child.tag]].append((child.text or "").strip())
    return {
        tag: "|".join([first, *filter(None, rest)])
        for tag, (first, *rest) in repeats.items()
    }


def read_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """The chunks of a file from where the stream stands."""
    while chunk := stream.read(_CHUNK_BYTES):
        yield chunk


def read_split(stream: BinaryIO, size: int, piece: int, pieces: int) -> Iterator[bytes]:
    """The chunks of one share of a file, framed by the tags around its records as a document.

    Shares meet where a record seems to end. That is a guess, but one that proves itself: after a
    cut inside a comment, a value or any other element, the frame's end tags are not well-formed.
    So if all pieces are well-formed, the file is, and they hold exactly its records.
    """
    opening, record_end, closing, _ = _infer_record_envelope(stream.read(READ_BYTES))
    own, following, beyond = (size * (piece + step) // pieces for step in range(3))
    start = _find_marker_end(stream, record_end, own, following) if piece else 0
    stop = _find_marker_end(stream, record_end, following, beyond)
    if piece:
        yield opening
    stream.seek(start)
    for position in range(start, stop, _CHUNK_BYTES):
        yield stream.read(min(_CHUNK_BYTES, stop - position))
    if not start < stop == size:
        yield closing


def frame_tags(stream: BinaryIO) -> list[str]:
    """The names of the elements that :func:`read_piece` repeats around every piece of a file."""
    stream.seek(0)
    with suppress(ParseError):
        return [
            name.rpartition(":")[2]
            for name in _infer_record_envelope(stream.read(READ_BYTES)).names
        ]
    return []


class _RecordEnvelope(NamedTuple):
    opening: bytes
    record_end: bytes
    closing: bytes
    names: list[str]


class _Node(NamedTuple):
    name: str
    start: int
    binds_prefix: bool
    children: list[_Node]


def _infer_record_envelope(head: bytes) -> _RecordEnvelope:
    """The tags around the records, and a record's end tag, as the start of a file shows them."""
    parser = expat.ParserCreate()
    path = [_Node("", 0, False, [])]
    roots = path[0].children

    def enter(name: str, attributes: dict) -> None:
        binds_prefix = any(attribute.startswith("xmlns:") for attribute in attributes)
        path.append(_Node(name, parser.CurrentByteIndex, binds_prefix, []))
        path[-2].children.append(path[-1])

    parser.StartElementHandler, parser.EndElementHandler = enter, lambda _: path.pop()
    with suppress(expat.ExpatError, LookupError, ValueError):
        parser.Parse(head)
    if not roots or not roots[0].children:
        raise ParseError("no record near the start of the file to cut it by")

    # The records are the children of the open element that has the most. A wrapper that binds a
    # prefix cannot be repeated, since a later one of the same name might not bind it.
    around = [roots[0], *takewhile(lambda node: not node.binds_prefix, path[2:])]
    counts = [len(node.children) for node in around]
    root, *wrappers = around = around[: counts.index(max(counts)) + 1]
    ((usual, _),) = Counter(child.name for child in around[-1].children).most_common(1)
    marker = head[root.start : root.start + 2]
    encoding = {b"<\0": "utf-16-le", b"\0<": "utf-16-be"}.get(marker, "utf-8")
    start_tags = [
        head[wrapper.start : wrapper.children[0].start] for wrapper in wrappers
    ]
    return _RecordEnvelope(
        opening=b"".join([head[: root.children[0].start], *start_tags]),
        record_end=f"</{usual}>".encode(encoding),
        closing="".join(f"</{node.name}>" for node in reversed(around)).encode(
            encoding
        ),
        names=[node.name for node in around],
    )


def _find_marker_end(stream: BinaryIO, marker: bytes, start: int, stop: int) -> int:
    """Where the first marker from ``start`` on ends, or else the file. Gives up past ``stop``."""
    for position in range(start, stop + 1, READ_BYTES):
        stream.seek(position)
        window = stream.read(READ_BYTES + len(marker))
        if marker in window:
            return position + window.index(marker) + len(marker)
        if len(window) <= READ_BYTES:
            return position + len(window)
    raise ParseError("no record ends within this share of the file")
