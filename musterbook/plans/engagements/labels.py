"""Constants for each source's ``engagement_type`` labels and the relevant press formats."""

GATHERING = "appreciation_event"
EMPOWERMENT_GRANT = "grant_empowerment"
RAPID_RESPONSE_GRANT = "grant_rapid_response"
DIRECT_GRANT = "grant_aaa"
NEWSLETTER = "newsletters_engagement"
PETITION = "petitions"
CAMPAIGN = "pl_campaign"
PRESS = "pr_placement"
SOCIAL = "instagram_post"

STORY_FORMAT = "stories"
OPED_FORMAT = "op-ed"

# Labels for each of the six activity sources, in the order the sources are combined.
ENGAGEMENT_TYPES_BY_SOURCE = {
    "gathering": (GATHERING,),
    "grant": (EMPOWERMENT_GRANT, RAPID_RESPONSE_GRANT, DIRECT_GRANT),
    "newsletter": (NEWSLETTER,),
    "petition": (PETITION,),
    "campaign": (CAMPAIGN,),
    "press": (PRESS,),
}
