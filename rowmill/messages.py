"""Error messages shown to owners for invalid step parameters, shared by runs and table-wide validation."""

INVALID_SOURCE_TYPE = "Invalid data type!"
INVALID_MODEL_KIND = "Invalid model type!"
INVALID_METHOD = "Invalid method!"
INVALID_COLUMNS = "Invalid columns!"
