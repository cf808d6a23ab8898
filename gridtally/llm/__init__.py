"""Operators that turn crawled pages and raw documents into training data for language models.

Every operator takes DataFrames and the names of the columns to use. Operators that return their
input preserve all its rows and columns, but overwrite any column with the same name as an output
column. Ids are integers. See the README in this directory for an overview.
"""

from gridtally.session import ship_module_with_tasks

ship_module_with_tasks(__name__)
