"""Reference implementations of the queries over storage file listings."""

from tests.plain.values import group_by_key


def _files_by_root(tables):
    for root_id, files in group_by_key(
        (f["root_id"], f) for f in tables.rows("stored_files")
    ).items():
        files_by_side = group_by_key((file["side"], file) for file in files)
        yield root_id, files_by_side["input"], files_by_side["output"]


def _filter_gzip_files(files, dir_parts=None):
    gzip_files = [file for file in files if file["rel_path"].endswith(".gz")]
    return [
        file
        for file in gzip_files
        if dir_parts in (None, file["rel_path"].split("/")[:-1])
    ]


def _size(files):
    return len(files), sum(file["size_bytes"] or 0 for file in files)


def _list_date_partitions(inputs):
    directories = {
        file["rel_path"].split("/")[0] for file in inputs if "/" in file["rel_path"]
    }
    return sorted(name for name in directories if name.startswith("updated_date="))


def input_discovery(tables):
    for root_id, inputs, _ in _files_by_root(tables):
        if any(file["rel_path"].count("/") == 1 for file in _filter_gzip_files(inputs)):
            yield root_id, "nested", *_size(_filter_gzip_files(inputs))
        else:
            yield root_id, "flat" if _filter_gzip_files(inputs, []) else "none", *_size(
                _filter_gzip_files(inputs, [])
            )


def partition_discovery(tables):
    for root_id, inputs, _ in _files_by_root(tables):
        partitions = _list_date_partitions(inputs)
        for ordinal, partition in enumerate(partitions, start=1):
            yield root_id, partition, ordinal, *_size(
                _filter_gzip_files(inputs, [partition])
            ), partition == partitions[-1]
        if not partitions and _filter_gzip_files(inputs, []):
            yield root_id, ".", 1, *_size(_filter_gzip_files(inputs, [])), True


def pending_partitions(tables):
    for root_id, inputs, outputs in _files_by_root(tables):
        for partition in _list_date_partitions(inputs):
            output = next(
                (
                    file
                    for file in outputs
                    if file["rel_path"] == f"{partition}.parquet"
                ),
                None,
            )
            if output is None:
                yield root_id, partition, "pending", False, False
                continue
            output_mtime = output["modified_at"]
            input_mtimes = [
                file["modified_at"] for file in _filter_gzip_files(inputs, [partition])
            ]
            is_stale = any(
                output_mtime and mtime and mtime > output_mtime
                for mtime in input_mtimes
            )
            yield root_id, partition, "done", output["size_bytes"] == 0, is_stale
