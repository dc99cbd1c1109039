"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can write to."""

import re
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession


def escape_glob(location: str) -> str:
    """Escape glob characters in ``location``, because Spark readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def input_files(df: DataFrame) -> DataFrame:
    """Return the input file URIs of ``df``, including empty files, as a ``value`` column. The list stays in the JVM."""
    spark = df.sparkSession
    jvm_class = partial(getattr, df.sparkSession._jvm)
    uri_seq = jvm_class("scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsc.parallelize(
        jvm_class("scala.jdk.javaapi.CollectionConverters").asJava(uri_seq)
    )
    dataset = spark._jsparkSession.createDataset(
        uris.rdd(), jvm_class("org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(dataset.toDF(), spark)


class SharedPath:
    """A file or folder on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder doesn't exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. It must not already exist."""
        temp_file = SharedPath(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path without overwriting ``target``."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot create {target.uri()}: another writer was first"
            )

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
