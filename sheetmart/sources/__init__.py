"""Sources and sinks: workbooks, landing tables, the warehouse and scratch storage."""
