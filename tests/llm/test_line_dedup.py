from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id
from tradeloom.llm.line_dedup import drop_shared_lines

FOOTER = "All rights reserved"


def test_shared_line_is_kept_only_for_smallest_doc_id(table):
    rows = [
        (5, f"first\n \t{FOOTER.upper()}\r\nshort one\n\n{FOOTER}"),
        (2, f"{FOOTER}\nshort one\n{FOOTER}"),
        (7, FOOTER),
        (None, f"{FOOTER}\n"),
    ]
    assert collect_by_doc_id(
        drop_shared_lines(table(rows)), "n_lines", "n_dropped", "kept_text"
    ) == [
        (3, 0, rows[1][1]),
        (5, 2, "first\nshort one\n"),
        (1, 1, ""),
        (2, 1, ""),
    ]


def test_normalization_is_ascii_only_and_length_is_in_code_points(table):
    texts = [
        "écoles sont\n" + "é" * 9 + "\n" + "😀" * 10,
        "Écoles sont\n" + "é" * 9 + "\n" + "😀" * 10,
        "écoles sont ",
    ]
    assert collect_by_doc_id(drop_shared_lines(table(texts)), "n_dropped") == [0, 1, 0]


def test_min_documents_counts_distinct_doc_ids(table):
    rows = [(1, f"{FOOTER}\n{FOOTER}"), (1, FOOTER), (2, FOOTER), (2, FOOTER)]
    assert collect_by_doc_id(
        drop_shared_lines(table(rows), min_documents=3), "n_dropped"
    ) == [0, 0, 0, 0]


def test_edge_case_texts_without_shared_lines_are_preserved(odd_documents):
    expected = [((text or "").count("\n") + 1, text or "") for text in EDGE_CASE_TEXTS]
    assert (
        collect_by_doc_id(drop_shared_lines(odd_documents), "n_lines", "kept_text")
        == expected
    )


def test_drops_all_lines_of_large_duplicate_document(table):
    text = "\n".join(f"line number {i}" for i in range(50_000))
    assert collect_by_doc_id(
        drop_shared_lines(table([text, text])), "n_dropped", "kept_text"
    ) == [(0, text), (50_000, "")]
