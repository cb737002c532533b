"""Column-expression builders shared by the operators (all JVM-side, codegen friendly)."""

from brinescope.functions.cleaning import clip_keep_null, floor_zero, in_range, mask_qc, nan_to_null
from brinescope.functions.calendar import calendar_columns, cyclic_columns
from brinescope.functions.stats import pearson_r, safe_div

__all__ = [
    "nan_to_null", "in_range", "mask_qc", "floor_zero", "clip_keep_null",
    "calendar_columns", "cyclic_columns", "pearson_r", "safe_div",
]
