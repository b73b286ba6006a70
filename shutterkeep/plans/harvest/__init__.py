"""Jobs that plan searches of the photo service, store their results and track their progress."""

from shutterkeep.plans.harvest.budget import (
    adaptive_slices,
    redundant_terms,
    task_yield,
    term_cover,
)
from shutterkeep.plans.harvest.progress import (
    api_quota_usage,
    missing_page_ranges,
    page_progress,
    photos_missed_by_slices,
    reopen_incomplete_tasks,
    slice_coverage_gaps,
    task_status,
)
from shutterkeep.plans.harvest.searches import (
    search_by_license,
    search_by_prefix,
    search_by_slice,
    search_by_term,
)
from shutterkeep.plans.harvest.seeding import (
    activate_seeded_tasks,
    frequent_search_terms,
    query_log_triage,
    seed_prefix_tasks,
    seed_slice_tasks,
    seed_term_tasks,
    top_up_term_tasks,
)
from shutterkeep.plans.harvest.storing import (
    flatten_search_pages,
    harvest_prefix_pages,
    harvest_slice_pages,
    harvest_term_pages,
    known_photo_prefilter,
)

__all__ = [
    "activate_seeded_tasks",
    "adaptive_slices",
    "api_quota_usage",
    "flatten_search_pages",
    "frequent_search_terms",
    "harvest_prefix_pages",
    "harvest_slice_pages",
    "harvest_term_pages",
    "known_photo_prefilter",
    "missing_page_ranges",
    "page_progress",
    "photos_missed_by_slices",
    "query_log_triage",
    "redundant_terms",
    "reopen_incomplete_tasks",
    "search_by_license",
    "search_by_prefix",
    "search_by_slice",
    "search_by_term",
    "seed_prefix_tasks",
    "seed_slice_tasks",
    "seed_term_tasks",
    "slice_coverage_gaps",
    "task_status",
    "task_yield",
    "term_cover",
    "top_up_term_tasks",
]
