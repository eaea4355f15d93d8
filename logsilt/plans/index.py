"""Registry of plans by name, used by the CLI."""

import inspect

from logsilt.plans import (
    audits,
    backups,
    completion,
    inventory,
    legacy,
    lifecycle,
    monitoring,
    previews,
    repairs,
    routed,
    streams,
    typed,
)

_WRITE_MODULES = (
    backups,
    routed,
    typed,
    lifecycle,
    completion,
    repairs,
    legacy,
    streams,
)
_REPORT_MODULES = (audits, inventory, monitoring, previews)

PLANS = {
    name: function
    for module in _WRITE_MODULES + _REPORT_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
