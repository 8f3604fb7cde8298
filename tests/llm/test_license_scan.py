"""Licences of a small tree of files."""

from __future__ import annotations

import pytest

from parcelpulse.llm.batches import stored
from parcelpulse.llm.license_scan import scan_licenses
from parcelpulse.llm.license_templates import TEMPLATES

APACHE, MIT = TEMPLATES[1][1], TEMPLATES[4][1]
WRAPPED = "\n".join(f"# {APACHE[k:k + 50]}" for k in range(0, len(APACHE), 50))
# a made-up tree
FILES = [
    ("a/LICENSE", MIT, "MIT", "a/LICENSE"),
    ("a/x.py", "nothing to say here today", "MIT", "a/LICENSE"),
    ("a/b/c/y.py", None, "MIT", "a/LICENSE"),
    ("a/b/c/y.py", None, "MIT", "a/LICENSE"),
    ("a/b/z.py", f"import os\n\n{'#' * 20}\n{WRAPPED}\n\nprint(os.name, 'more code follows')", "Apache-2.0", "a/b/z.py"),
    ("a/d/COPYING.txt", "This work is licensed under the GNU General Public License, version 3.", "GPL-3.0", "a/d/COPYING.txt"),
    ("a/d/w.py", "", "GPL-3.0", "a/d/COPYING.txt"),
    ("a/d/e/LICENSE", "ask the owner before you copy a thing", "unknown", "a/d/e/LICENSE"),
    ("a/d/e/f/u.py", "plain", "unknown", "a/d/e/LICENSE"),
    ("a/own.py", "x = 1\n# Licensed under the Blue Teapot Terms of Quibble Inc\ny = 2", "unknown", "a/own.py"),
    ("a/reserved.py", "# All rights reserved.\nx = 1", "All-Rights-Reserved", "a/reserved.py"),
    ("a/both.py", "# All rights reserved.\nx = compute(y)\n# Released under the MIT License.", "MIT", "a/both.py"),
    ("a/g2.py", "This work is licensed under the GNU General Public License, version 2.", "GPL-2.0", "a/g2.py"),
    ("a/l.py", "This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0", "a/l.py"),
    ("a/sa.txt", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0", "a/sa.txt"),
    ("ab/v.py", "the license of the work is a version of the terms", None, None),
    ("top.txt", "plain", None, None),
    (None, "Released under the MIT License.", "MIT", None),
    (None, None, None, None),
]


def test_own_notices_and_inherited_licences(spark):
    rows = [(k, path, text, "old", "x") for k, (path, text, _, _) in enumerate(FILES)]
    files = stored(spark.createDataFrame(rows, "id long, path string, text string, license string, row string"))
    found = {r.id: (r.license, r.declared_in) for r in scan_licenses(files).collect()}
    assert found == {k: (name, source) for k, (_, _, name, source) in enumerate(FILES)}


def test_a_licence_at_the_root_reaches_all_files(spark):
    files = stored(spark.createDataFrame([("LICENSE", MIT), ("a.txt", "x"), ("b/c/d.txt", "x")], "path string, text string"))
    assert {r.declared_in for r in scan_licenses(files).collect()} == {"LICENSE"}


def test_no_files_and_too_many_templates(spark):
    files = stored(spark.createDataFrame([], "path string, text string"))
    assert scan_licenses(files).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(files, [])


def test_each_template_is_recognised_as_its_own_licence(spark):
    files = stored(spark.createDataFrame([(name, f"{k}.txt", text) for k, (name, text) in enumerate(TEMPLATES)], "own string, path string, text string"))
    assert [(r.own, r.license) for r in scan_licenses(files).collect() if r.own != r.license] == []
