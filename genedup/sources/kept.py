"""Tables kept in the shared checkpoint folder for as long as the files and the code they are made from stay the same."""

from __future__ import annotations

import hashlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from genedup import functions, operators
from genedup.session import checkpoint_root, materialize_path, remove_scratch


def _file_system(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def code_version() -> str:
    """A digest of the code of all operators and column functions."""
    found = hashlib.sha1()
    for package in (functions, operators):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            found.update(module.module_finder.find_spec(module.name).loader.get_source(module.name).encode())
    return found.hexdigest()


def input_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A digest that changes with the files of the named input tables, in any format and at any depth, or with the code."""
    found = [code_version()]
    for name in names:
        fs, pattern = _file_system(spark, f"{data_dir.rstrip('/')}/{name}.*")
        for table in fs.globStatus(pattern) or []:
            files = fs.listFiles(table.getPath(), True)
            while files.hasNext():
                f = files.next()
                if f.getPath().getName()[0] not in "._":
                    found.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha1(" ".join(sorted(found)).encode()).hexdigest()


def keep(spark: SparkSession, name: str, inputs: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` made from ``inputs`` (see :func:`input_version`): read if it exists, else made and kept.

    A table is written elsewhere and moved into place when complete, so readers never see a part of it.
    """
    target = f"{checkpoint_root(spark)}/genedup-kept/{name}-{inputs[:16]}"
    fs, path = _file_system(spark, target)
    if not fs.exists(path):
        _, fresh = materialize_path(make(), name)
        fs.mkdirs(path.getParent())
        if fs.exists(path):  # another job was faster
            remove_scratch(spark, fresh)
        else:
            fs.rename(_file_system(spark, fresh)[1], path)
    return spark.read.parquet(target)
