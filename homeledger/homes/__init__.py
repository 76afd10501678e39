"""Reports that count each home exactly once.

A home is a duplicate group (id ``g<group>``) or an ungrouped advert (``a<code>``). These reports
omit the legacy quirks that the warehouse's stock and flow tables keep for backward compatibility.
"""
