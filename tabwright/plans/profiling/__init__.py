"""Jobs that profile the crash and flight tables. Each returns the data for a chart or report.

The ``dataset`` parameter, where present, accepts the name of any table in the source folder.
"""
