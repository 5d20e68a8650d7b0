"""A small events page used by several tests.

All names, ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

SAMPLE_PAGE = {
    "_links": {"next": {"href": "/events.json?startDateTime=2024-01-01T00%3A00%3A00Z&page=1&size=200"}},
    "_embedded": {"events": [
        {"id": "E1", "name": "Harbour Lights",
         "dates": {"start": {"dateTime": "2024-07-05T01:00:00Z", "localDate": "2024-07-04"}},
         "place": {"state": {"name": "Ontario"}, "postalCode": "M5V", "location": {"latitude": "43.6"}},
         "priceRanges": [{"type": "standard", "currency": "CAD", "min": 100.0, "max": 200.0},
                         {"type": "vip", "currency": "USD", "min": 0.0, "max": 50.0},
                         {"type": "free", "currency": "USD", "min": 0.0, "max": 0.0}],
         "classifications": [{"primary": True, "family": False, "genre": {"name": "Rock"}},
                             {"primary": False, "genre": {"name": "Pop"}}],
         "sales": {"presales": [
             {"name": "fan", "startDateTime": "2024-03-01T23:00:00Z", "endDateTime": "2024-03-02T01:00:00Z"},
             {"name": "card", "startDateTime": "TBA", "endDateTime": "2024-03-05T00:00:00Z"}]},
         "_embedded": {"venues": [{"id": "V1", "postalCode": "02134"}, {"id": "V2"}],
                       "attractions": [{"id": "A1", "name": "The Tides", "classifications": [
                           {"primary": True, "segment": {"name": "Music"}, "genre": {"name": "Rock"},
                            "subGenre": {"name": "Alt"}},
                           {"primary": True, "segment": {"name": "Music"}, "genre": {"name": "Jazz"},
                            "subGenre": {"name": "Swing"}}]}]}},
        {"id": "E2", "dates": {"start": {"localDate": "2024-01-15"}},
         "_embedded": {"attractions": [{"id": "A1", "name": "The Tides"}, {"id": "A2", "name": "Solo"}]}},
        {"id": "E3"},
    ]},
}

FETCHED = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
PAGES_DDL = ("page_id bigint, crawl_id bigint, feed string, request_start string, request_page int, "
             "fetched_at timestamp, http_status int, body string")


NO_BODY = object()


def page_row(page_id=1, crawl_id=10, body=None, start="2024-01-01T00:00:00Z", page=0, status=200,
             fetched=FETCHED, feed="events"):
    """A stored response; ``body=None`` means the sample page, ``NO_BODY`` a NULL body."""
    text = json.dumps(SAMPLE_PAGE) if body is None else (None if body is NO_BODY else body)
    return (page_id, crawl_id, feed, start, page, fetched, status, text)


def with_page_number(n: int) -> str:
    page = json.loads(json.dumps(SAMPLE_PAGE))
    page["_links"]["next"]["href"] = f"/events.json?startDateTime=2024-01-01T00%3A00%3A00Z&page={n}&size=200"
    return json.dumps(page)
