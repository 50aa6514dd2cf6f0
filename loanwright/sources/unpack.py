"""Worker-side unpacking of drops: runs inside Arrow-batched Python tasks.

Only the standard library and pyarrow are used here, so the functions can be shipped to
executors by value. Each archive is opened in memory, never extracted to disk, and lines
are emitted in bounded batches as they are decompressed.
"""

from __future__ import annotations

import contextlib
import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa

LINES_PER_BATCH = 20_000


def kind_of(path: str) -> str | None:
    low = path.lower()
    if low.endswith(".csv"):
        return "csv"
    if low.endswith(".zip"):
        return "zip"
    return None


def open_text(path: str, content: bytes, member: str) -> Iterator[str]:
    """Lines of a drop's CSV text without their ends, decompressed as they are read.

    Nothing is yielded for an archive without the wanted member. Bytes that are not UTF-8
    raise an error that names the path.
    """
    kind = kind_of(path)
    with contextlib.ExitStack() as stack:
        if kind == "zip":
            archive = stack.enter_context(zipfile.ZipFile(io.BytesIO(content)))
            if member not in archive.namelist():
                return
            raw = stack.enter_context(archive.open(member))
        elif kind == "csv":
            raw = io.BytesIO(content)
        else:
            return
        text = stack.enter_context(io.TextIOWrapper(raw, encoding="utf-8-sig", newline="\n"))
        try:
            for line in text:
                yield line.removesuffix("\n").removesuffix("\r")
        except UnicodeDecodeError as e:
            raise ValueError(f"{path} is not UTF-8 text: {e}") from e


def header_reader(member: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            paths, headers = [], []
            for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
                for header in islice(open_text(path, content, member), 1):
                    paths.append(path)
                    headers.append(header)
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(headers, pa.string())], ["path", "header"])

    return run


def line_reader(member: str, layouts: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "line_no", "layout", "line"]
        for b in batches:
            for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
                lines = open_text(path, content, member)
                layout = layouts.get(next(lines, ""))
                rows = ((i, line) for i, line in enumerate(lines, start=1) if line != "")
                while part := list(islice(rows, LINES_PER_BATCH)):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([path] * len(part), pa.string()),
                            pa.array([i for i, _ in part], pa.int64()),
                            pa.array([layout] * len(part), pa.int32()),
                            pa.array([ln for _, ln in part], pa.string()),
                        ],
                        names,
                    )

    return run


def record_counter(member: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = []
            for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
                lines = open_text(path, content, member)
                next(lines, None)
                counts.append(sum(line != "" for line in lines))
            yield pa.RecordBatch.from_arrays([b.column("path"), pa.array(counts, pa.int64())], ["path", "records"])

    return run


def member_lister(member: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p, m, s, w = [], [], [], []
            for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for info in z.infolist():
                        p.append(path)
                        m.append(info.filename)
                        s.append(info.file_size)
                        w.append(info.filename == member)
            yield pa.RecordBatch.from_arrays(
                [pa.array(p, pa.string()), pa.array(m, pa.string()), pa.array(s, pa.int64()), pa.array(w, pa.bool_())],
                ["path", "member", "size", "wanted"],
            )

    return run


