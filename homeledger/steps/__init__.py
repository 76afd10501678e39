"""Jobs that each expose one intermediate result of the warehouse build.

Use them to debug an unexpected report value by inspecting the rows at each upstream step. They run
the same code as the refresh, over the full source data.
"""
