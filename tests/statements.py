"""Map each query with an exact, deterministic result to its reference SQL."""

from nearsay.plans import (
    delivery,
    delivery_sql,
    dictionary,
    dictionary_sql,
    index,
    index_sql,
    ingest,
    ingest_sql,
    insight,
    insight_sql,
    model,
    model_sql,
    registry,
    registry_sql,
    search,
    search_sql,
    streams,
    streams_sql,
)

STATEMENTS = {
    ingest.decode_statuses: ingest_sql.DECODED_STATUSES,
    ingest.quarantine_bad_input: ingest_sql.REJECTED_RECORDS,
    ingest.backfill_archive_to_store: ingest_sql.BACKFILLED_STORE,
    ingest.compact_document_store: ingest_sql.COMPACTED_STORE,
    ingest.keyed_line_corpus: ingest_sql.TOKENIZED_LINES,
    ingest.ascii_corpus_tokens: ingest_sql.TOKENIZED_DOCUMENTS,
    dictionary.load_synonym_file: dictionary_sql.DICTIONARY_WITH_FILES,
    dictionary.cache_model_synonyms: dictionary_sql.DICTIONARY_WITH_MODEL,
    dictionary.vocabulary_key_audit: dictionary_sql.KEY_AUDIT,
    dictionary.ordered_synonym_lists: dictionary_sql.SYNONYM_LISTS,
    dictionary.export_synonym_file: dictionary_sql.EXPORTED_LINES,
    dictionary.symmetrize_dictionary: dictionary_sql.TWO_WAY_DICTIONARY,
    dictionary.prune_dictionary: dictionary_sql.USAGE_VERDICTS,
    dictionary.rescore_dictionary: dictionary_sql.RESCORED_DICTIONARY,
    dictionary.synonym_groups: dictionary_sql.SYNONYM_GROUPS,
    dictionary.synonym_hub_rank: dictionary_sql.HUB_RANKS,
    model.word_top_neighbours: model_sql.NEAREST_WORDS,
    model.rank_file_synonyms: model_sql.FILE_SYNONYM_RANKS,
    model.retrofit_word_vectors: model_sql.RETROFITTED_COMPONENTS,
    registry.register_dictionary_words: registry_sql.REGISTRY_WITH_DICTIONARY_WORDS,
    registry.refresh_stale_queries: registry_sql.TERM_CHANGES,
    registry.retire_unfollowed_queries: registry_sql.QUERY_AUDIENCES,
    registry.registry_history: registry_sql.REGISTRY_HISTORY,
    registry.expansion_as_registered: registry_sql.TERMS_AS_REGISTERED,
    registry.multi_hop_expansion: registry_sql.MULTI_HOP_TERMS,
    registry.equivalent_queries: registry_sql.EQUIVALENCE_GROUPS,
    registry.unmatchable_terms: registry_sql.UNMATCHABLE_TERMS,
    search.synonym_search_end_to_end: search_sql.MATCHES_FROM_RAW_INPUTS,
    search.match_exact_terms: search_sql.EXACT_TERM_MATCHES,
    search.explain_matches: search_sql.EXPLAINED_MATCHES,
    search.match_ignoring_case: search_sql.CASELESS_MATCHES,
    search.match_phrase_terms: search_sql.PHRASE_MATCHES,
    search.match_as_of: search_sql.MATCHES_AS_OF,
    search.new_query_lookback: search_sql.LOOKBACK_MATCHES,
    search.ranked_synonym_search: search_sql.BEST_BY_BM25,
    search.rerank_matches_by_vector: search_sql.BEST_BY_MEANING,
    search.long_document_search: search_sql.LONG_DOCUMENT_HITS,
    insight.expansion_gain: insight_sql.EXPANSION_GAIN,
    insight.dictionary_gaps: insight_sql.UNEXPANDED_SEARCHES,
    insight.dictionary_load_impact: insight_sql.LOAD_IMPACT,
    insight.superstring_filter_loss: insight_sql.SUPERSTRING_LOSS,
    insight.synonym_contribution: insight_sql.TERM_CONTRIBUTIONS,
    insight.overlapping_queries: insight_sql.OVERLAPPING_PAIRS,
    insight.term_fanout: insight_sql.TERM_FANOUT,
    insight.region_filter_coverage: insight_sql.REGION_COVERAGE,
    insight.match_map_cells: insight_sql.MAP_CELLS,
    insight.top_hashtags_per_query: insight_sql.TOP_HASHTAGS,
    index.build_inverted_index: index_sql.INVERTED_INDEX,
    index.corpus_vocabulary: index_sql.RANKED_VOCABULARY,
    index.approx_frequent_terms: index_sql.FREQUENT_TERMS,
    index.cooccurring_terms: index_sql.RELATED_TERMS,
    delivery.matches_grouped_by_query: delivery_sql.HOURLY_BUNDLES,
    delivery.batch_preview: delivery_sql.HOURLY_PREVIEW,
    delivery.subscription_periods: delivery_sql.SUBSCRIPTION_PERIODS,
    delivery.route_deliveries: delivery_sql.ROUTED_POSTS,
    delivery.unheard_matches: delivery_sql.UNHEARD_MATCHES,
    delivery.subscriber_daily_digest: delivery_sql.DAILY_DIGESTS,
    streams.stream_region_feed_to_topic: streams_sql.FORWARDED_PAYLOADS,
    streams.stream_topic_record_counts: streams_sql.TOPIC_FLOW,
    streams.stream_subscription_requests: streams_sql.REGISTRATION_REQUESTS,
    streams.stream_subscription_state: streams_sql.CURRENT_FOLLOWERS,
    streams.stream_register_queries: streams_sql.REGISTRY_WITH_MESSAGES,
    streams.stream_store_and_deliver: streams_sql.DELIVERED_MESSAGES,
    streams.stream_publish_deliveries: streams_sql.PUBLISHED_TEXTS,
    streams.stream_subscriber_feeds: streams_sql.SUBSCRIBER_FEEDS,
    streams.stream_subscribe_to_delivery: streams_sql.DELIVERIES_BY_EVENT_TIME,
    streams.stream_dictionary_loads: streams_sql.DICTIONARY_LOADS,
    streams.stream_index_updates: streams_sql.TERM_STATISTICS,
    streams.stream_match_rates: streams_sql.MATCH_RATES,
    streams.stream_trending_queries: streams_sql.HOURLY_TRENDS,
    streams.stream_match_bursts: streams_sql.MATCH_BURSTS,
}
