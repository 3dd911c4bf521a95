import numpy as np
import pytest

from edrscope.llm.token_files import count_tokens


@pytest.mark.parametrize(("width", "end", "top"), [(2, 1, 5), (2, 0, 3), (2, 0x0A0A, 0x0A0C), (4, 10, 12), (4, 0, 2), (2, 50_256, 50_258)])
def test_lengths_match_a_plain_scan_however_files_are_split(spark, tmp_path, width, end, top):
    draw, files = np.random.default_rng(width + end), {}
    for name, size in (("a", 60), ("b", 61), ("mark", 40), ("empty", 0)):
        ids = draw.integers(max(0, top - 6), top, size)
        ids[::13] = end
        if name == "mark":  # begins like a text with a byte order mark
            ids = np.r_[0xBBEF, 0x0ABF, ids, end]
        files[name] = ids.astype(f"<u{width}")
        files[name].tofile(tmp_path / name)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        rows = count_tokens(spark, str(tmp_path), end, width).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for name, ids in files.items():
        ends = np.flatnonzero(ids == end).tolist()
        expected = [(a + 1, b - a - 1, True) for a, b in zip([-1, *ends], ends, strict=False)]
        if len(ids) and ids[-1] != end:
            last = ends[-1] + 1
            expected.append((last, len(ids) - last, False))
        own = sorted((r for r in rows if r.file.endswith(f"/{name}")), key=lambda r: r.document)
        assert [r.document for r in own] == list(range(len(own)))
        assert [(r.start, r.n_tokens, r.ended) for r in own] == expected
