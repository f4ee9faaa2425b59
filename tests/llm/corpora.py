"""Small test corpora. All text, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "north": "ka ki ku sta sti vor vik lund berg ny".split(),
    "south": "la le lo ma mi ña ción ara ello que".split(),
    "east": "да не по ва ст ов ен ич ко ми".split(),
}
# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "kept n_words score lang_pred rejected held_out fingerprint component_id key row start block "
    "content metadata n_tokens token_ids decoded pii_spans item_ids contaminated hash rule size"
).split()


def prose(seed: int, words: int = 80, language: str = "north") -> str:
    rng = random.Random(f"{language}{seed}")
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, words, 12)
    ]
    return "\n".join(sentences)


BENCHMARK = [
    (2, prose(900, 30)),
    (2, prose(900, 30)),
    (10, prose(900, 24)),
    (11, "Three short words"),
    (12, "?!"),
    (13, None),
    (None, prose(901, 12)),
]


def make_edge_case_documents() -> list[tuple]:
    """Return (id, text, language) rows covering typical documents and all known edge cases."""
    languages = list(SYLLABLES)
    rows = [
        (n, prose(n, 60 + n, languages[n % 3]), languages[n % 3]) for n in range(60)
    ]
    edge_cases = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "a",
        "one two three",
        "12345 67890 ###",
        "\x00 nul\x00\x00 \x1c\x85\xa0  \u3000x 😀😀 ß İ ǅ ²½ é <|endoftext|> it's I'LL we've",
        "a" * 5_000,
        "ab " * 3_000,
        "ab " * 20,
        prose(0, 60),
        prose(0, 60).upper(),
        prose(3, 63).replace(" ", " \t ") + " end",
        "same line\n" * 30 + "\n\n \n \n",
        f"{prose(70)} {prose(900, 30).upper()} three, SHORT-words {prose(901, 12)}",
        f"{prose(71)} é jo.x@example.org 10.0.0.256 10.0.0.25 4111 1111 1111 1111 +49 30 1234567",
        prose(72, 30_000),
        prose(73, 100) + prose(72, 30_000)[5_000:9_000],
    ]
    rows += [(100 + n, text, "north") for n, text in enumerate(edge_cases)]
    return rows + [
        rows[5],
        rows[5],
        (6, prose(80), "north"),
        (None, prose(9, 69), "north"),
        (None, prose(81), None),
        (None, None, None),
        (-(2**63), prose(12, 40), None),
        (2**63 - 1, prose(15, 75), "north"),
    ]


def write_corpus(folder: Path, rows: list[tuple], benchmark: list[tuple]) -> str:
    """Write the ``documents`` (with colliding column names), ``labels`` and ``benchmark`` tables."""

    def extract_column(
        records: list[tuple], index: int, dtype: pa.DataType
    ) -> pa.Array:
        return pa.array([row[index] for row in records], dtype)

    ids = extract_column(rows, 0, pa.int64())
    texts = extract_column(rows, 1, pa.string())
    sizes = [
        len(text) if text and n % 7 else None for n, (_, text, _) in enumerate(rows)
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": extract_column(rows, 2, pa.string()),
            "source": pa.array(
                [size and f"s{size % 3}" for size in sizes[::-1]], pa.string()
            ),
            "n_chars": pa.array(sizes, pa.int64()),
            **{
                name: pa.array(["clash"] * len(rows), pa.string())
                for name in CLASHING_COLUMNS
            },
        },
        "labels": {
            "doc_id": ids,
            "quality": pa.array(
                [size and int(size > 200) for size in sizes], pa.int32()
            ),
        },
        "benchmark": {
            "item_id": extract_column(benchmark, 0, pa.int64()),
            "text": extract_column(benchmark, 1, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))
