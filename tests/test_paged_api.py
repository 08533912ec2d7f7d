import json
import os

from snapshot_lake.sources import paged_api


def _serve(folder, pages, extra_empty=8):
    """Write made-up API pages as files, followed by empty pages."""
    for n, records in enumerate(pages, start=1):
        with open(os.path.join(folder, f"page-{n}.json"), "w", encoding="utf-8") as fh:
            json.dump(records, fh)
    for n in range(len(pages) + 1, len(pages) + 1 + extra_empty):
        with open(os.path.join(folder, f"page-{n}.json"), "w", encoding="utf-8") as fh:
            fh.write("[]")


def test_last_page_found_by_doubling_and_bisection(scratch_dir):
    _serve(scratch_dir, [[{"id": str(i)}] for i in range(5)])
    assert paged_api.last_page(f"file://{scratch_dir}/page-{{page}}.json", 200) == 5


def test_empty_first_page_means_no_pages(scratch_dir):
    _serve(scratch_dir, [], extra_empty=2)
    assert paged_api.last_page(f"file://{scratch_dir}/page-{{page}}.json", 200) == 0


def test_pages_are_read_in_parallel_ranges(spark, scratch_dir):
    pages = [[{"id": f"{p}-{i}", "name": "Bräu"} for i in range(3)] for p in range(7)]
    _serve(scratch_dir, pages)
    df = paged_api.read_pages(spark, f"file://{scratch_dir}/page-{{page}}.json", tasks=4, requests_per_second=1000)
    rows = sorted(df.collect(), key=lambda r: r.page)
    assert [r.page for r in rows] == list(range(1, 8))
    assert all(r.records == 3 for r in rows)
    assert json.loads(rows[0].body)[0]["name"] == "Bräu"
    assert df.rdd.getNumPartitions() == 4


def test_tasks_share_one_request_rate():
    reader = paged_api.PagedJsonReader({"url": "", "pages": "10", "tasks": "4", "requests_per_second": "2"})
    ranges = reader.partitions()
    assert [(r.first, r.last) for r in ranges] == [(1, 3), (4, 6), (7, 9), (10, 10)]
    assert [r.delay for r in ranges] == [0, 0.5, 1, 1.5]
    assert {r.pause for r in ranges} == {2}
