"""Build MLlib vectors without a Python worker."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_SPARSE_VECTOR_TYPE = 0


def indicator_vector(indices: Column, size: int) -> Column:
    """Build a sparse vector with ones at ``indices``, which must be sorted, distinct and zero-based.

    Spark cannot cast to a vector, but its JSON parser accepts the underlying ``VectorUDT`` struct.
    """
    ones = F.array_repeat(F.lit(1.0), F.size(indices))
    udt_fields = {
        "type": F.lit(_SPARSE_VECTOR_TYPE),
        "size": F.lit(size),
        "indices": indices,
        "values": ones,
    }
    record = F.struct(
        F.struct(*[value.alias(name) for name, value in udt_fields.items()]).alias(
            "vector"
        )
    )
    return F.from_json(
        F.to_json(record), StructType([StructField("vector", VectorUDT())])
    )["vector"]
