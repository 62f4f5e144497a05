-- Every fact with its precedence within its encounter. Of rival facts, the lowest number counts.
SELECT *, dense_rank() OVER (
        PARTITION BY encounter_num
        ORDER BY modifier_cd = '@' DESC, start_date DESC NULLS LAST, instance_num DESC,
            concept_cd DESC, modifier_cd DESC, provider_id DESC
    ) AS precedence
FROM observation_fact
