import re
import textwrap
from pathlib import Path

import pyspark
import pytest

from minutewise.llm.licences import ISC_TEXT, MIT_TEXT, known_licences, scan_licences


def test_whole_texts_and_notices(spark):
    rows = [
        (1, MIT_TEXT), (2, "Copyright (c) 2020 Someone\n\n" + MIT_TEXT.upper().replace('"', "'").replace("\n", "\r\n  ")),
        (3, MIT_TEXT + " And more."), (4, ISC_TEXT), (5, None), (6, ""), (7, "© 2021 Someone"),
        (8, "Text.\n  licensed under the apache LICENCE - version 2.0\nMore text.\nReleased under the MIT License."),
        (9, "Released under the MIT License."), (9, "Released under the MIT License."), (None, "plain"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    found = sorted(((r.doc_id or 0, r.licence, r.notices, r.digest is None) for r in scan_licences(docs, known_licences(spark)).collect()), key=str)
    assert found == sorted([
        (1, "MIT", [], False), (2, "MIT", [], False), (3, None, [], False), (4, "ISC", [], False), (5, None, [], True),
        (6, None, [], True), (7, None, [], True), (8, None, ["Apache-2.0", "MIT"], False),
        (9, "MIT", ["MIT"], False), (9, "MIT", ["MIT"], False), (0, None, [], False)], key=str)


def test_whole_licences_at_any_line_width(spark):
    known, rows = known_licences(spark), []
    for licence, text in known.where("text like '%\n%'").collect():
        paragraphs = [p if "All rights reserved" in p else " ".join(p.split()) for p in re.split(r"\n\s*\n", text)]
        for width in (30, 50, 65, 72, 80, 100, 130, 100_000):
            rows.append((f"{licence} {width}", "\n\n".join(p if "\n" in p else textwrap.fill(p, width) for p in paragraphs)))
    found = {r.doc_id: r.licence for r in scan_licences(spark.createDataFrame(rows, "doc_id string, text string"), known).collect()}
    assert len(found) == len(rows) > 100 and {k: v for k, v in found.items() if k.split()[0] != v} == {}


def test_licence_files_of_installed_packages(spark):
    folder = Path(pyspark.__file__).parent / "licenses"
    wanted = {"bootstrap": "MIT", "jquery": "MIT", "mustache": "MIT", "d3.min.js": "ISC", "join": "BSD-3-Clause",
              "cloudpickle": "BSD-3-Clause", "py4j": "BSD-3-Clause", "CC0": "CC0-1.0", "datatables": None, "jdom": None}
    files = {name: folder / f"LICENSE-{name}.txt" for name in wanted}
    if not all(file.exists() for file in files.values()):
        pytest.skip("this PySpark comes without these licence files")
    docs = spark.createDataFrame([(name, file.read_text()) for name, file in files.items()], "doc_id string, text string")
    assert {r.doc_id: r.licence for r in scan_licences(docs, known_licences(spark)).collect()} == wanted


def test_licence_wording_is_no_copyright_notice(spark):
    wrapped = ISC_TEXT.replace("above copyright", "above\ncopyright")
    docs = spark.createDataFrame([(1, wrapped), (2, "(c) You must retain"), (3, "(c) 2020 Someone")], "doc_id long, text string")
    found = {r.doc_id: (r.licence, r.digest is None) for r in scan_licences(docs, known_licences(spark)).collect()}
    assert found == {1: ("ISC", False), 2: (None, False), 3: (None, True)}


def test_a_title_does_not_matter(spark):
    docs = spark.createDataFrame([(1, "The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n" + MIT_TEXT), (2, "ISC License\n" + ISC_TEXT)],
                                 "doc_id long, text string")
    assert {r.doc_id: r.licence for r in scan_licences(docs, known_licences(spark)).collect()} == {1: "MIT", 2: "ISC"}


def test_notices_in_the_documents(documents):
    notices = ("Apache License, Version 2.0.", "GNU General Public License, version 3.", "Released under the MIT License.", "CC BY-NC 4.0.")
    found = {r.doc_id for r in scan_licences(documents, known_licences(documents.sparkSession)).collect() if r.notices}
    assert found == {r.doc_id for r in documents.collect() if any(line.endswith(notices) for line in r.text.split("\n"))}


def test_no_documents(spark, no_documents):
    assert scan_licences(no_documents, known_licences(spark)).count() == 0
    some = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    assert scan_licences(some, known_licences(spark).where("false")).first().licence is None
