"""Reports built on the warehouse. Like models, they declare their inputs by name and are run by ``Warehouse.apply``."""
