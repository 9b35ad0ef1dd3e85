WITH ${all_feeds_merged}
${member_claims}
