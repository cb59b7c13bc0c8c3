"""Sequential Python reference implementations of the jobs. Each takes the input directory and returns the expected rows."""

from tests.models import documents, files, keyspace, pages, requests, shop

_MODULES = (documents, files, keyspace, pages, requests, shop)

MODELS = {model.__name__: model for module in _MODULES for model in module.MODELS}
