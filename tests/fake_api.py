"""A fake order API client that executors can use without a server."""

from __future__ import annotations

import sys
from collections import Counter

from pyspark import cloudpickle

EMPTY_PAGE_BODY = '{"data":[],"has_more":true}'

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedApi:
    """Cycles through the scripted responses for each (shop, page). Unscripted pages are empty."""

    def __init__(self, script):
        self.script, self.asked = script, Counter()

    def get(self, shop_id, day, page_no):
        responses = self.script.get((shop_id, page_no), [(200, EMPTY_PAGE_BODY)])
        response = responses[self.asked[shop_id, page_no] % len(responses)]
        self.asked[shop_id, page_no] += 1
        if isinstance(response, Exception):
            raise response
        return response

    def close(self):
        pass
