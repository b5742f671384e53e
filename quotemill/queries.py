"""Registry of each package's public `(spark, data_dir)` query functions, keyed by name."""

import inspect
from importlib import import_module

PACKAGES = (
    "plans",
    "loads",
    "marts",
    "dashboard",
    "quality",
    "analytics",
    "streaming",
    "models",
)

QUERIES = {
    name: function
    for module in (
        import_module(f"quotemill.{package}.queries") for package in PACKAGES
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
