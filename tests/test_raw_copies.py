"""Made-up capture files of one name in two folders."""

from __future__ import annotations

from storyhook.sources.feeds import numbered_lines


def test_lines_of_copied_files_are_there_once(spark, tmp_path):
    for folder, lines in (("a", "one\ntwo\n"), ("b", "one\ntwo\nthree\n")):
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "x.jsonl").write_text(lines)
    found = numbered_lines(spark, str(tmp_path / "in"), "*.jsonl", str(tmp_path / "stored"))
    assert sorted(tuple(r) for r in found.collect()) == [("x.jsonl", 1, "one"), ("x.jsonl", 2, "two"), ("x.jsonl", 3, "three")]
