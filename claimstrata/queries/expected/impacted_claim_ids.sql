WITH ${all_feeds_merged}
${impacted}
