SELECT unnest([
    'Exercises', 'ActionItems', 'Locations', 'Domains', 'Levels', 'ResumesProfiles',
    'RemoteStatus', 'Companies', 'People', 'BusinessUnits', 'FunctionalUnits',
    'InterviewRounds', 'QuestionRetrospectives', 'BehavioralPatterns', 'BehavioralProblems',
    'Roles', 'Requirements', 'Offers', 'Interviews']) AS token
